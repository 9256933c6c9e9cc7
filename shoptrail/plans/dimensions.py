"""Create, load and read the lake's user and product dimensions."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.operators.dimensions import (
    DIMENSION_SPECS,
    Dimensions,
    DimensionSpec,
    get_new_rows,
    get_rejected_rows,
)
from shoptrail.schemas import Schema, conform_to_schema, to_ddl
from shoptrail.session import run_together
from shoptrail.sources.versions import VersionedStore

_log = logging.getLogger(__name__)


def create_dimensions(store: VersionedStore, dimensions: Dimensions) -> None:
    """Initialize the stored dimensions from tables that already enforce key and not-null constraints."""
    if store.complete():
        raise ValueError(
            f"{store.path} holds dimensions already; load a batch into them instead"
        )
    with store.create() as version_dir:
        writers = (
            conform_to_schema(df, spec.schema).write
            for spec, df in zip(DIMENSION_SPECS, dimensions, strict=True)
        )
        run_together(
            store.spark,
            *(
                partial(w.parquet, f"{version_dir}/{s.name}")
                for s, w in zip(DIMENSION_SPECS, writers)
            ),
        )


def load_dimensions(
    store: VersionedStore,
    users: DataFrame | None = None,
    products: DataFrame | None = None,
) -> None:
    """Insert rows with new keys from a batch of users, products or both. Existing rows are never updated.

    Each load writes only its inserted and rejected rows, and commits atomically across both
    dimensions.
    """
    batches = zip(
        DIMENSION_SPECS, read_dimensions(store), (users, products), strict=True
    )
    with store.create() as version_dir:
        tasks = (
            partial(_load_dimension, version_dir, spec, stored, batch)
            for spec, stored, batch in batches
            if batch is not None
        )
        run_together(store.spark, *tasks)


def read_dimensions(store: VersionedStore) -> Dimensions:
    """Read the stored user and product dimensions."""
    return Dimensions._make(
        store.read_all(spec.name, spec.schema) for spec in DIMENSION_SPECS
    )


def read_last_inserted(store: VersionedStore) -> Dimensions:
    """Read the users and products inserted by the latest load."""
    return Dimensions._make(
        store.read_latest(spec.name, spec.schema) for spec in DIMENSION_SPECS
    )


def read_last_rejected(store: VersionedStore, spec: DimensionSpec) -> DataFrame:
    """Read the rows rejected by the latest load, each with its list of missing columns."""
    return store.read_latest(f"refused_{spec.name}", _rejected_schema(spec))


def _load_dimension(
    version_dir: str, spec: DimensionSpec, stored: DataFrame, batch: DataFrame
) -> None:
    incoming_df = conform_to_schema(batch, {"load_seq": "bigint", **spec.schema})
    get_new_rows(stored, incoming_df, spec).write.parquet(f"{version_dir}/{spec.name}")
    rejected_path = f"{version_dir}/refused_{spec.name}"
    get_rejected_rows(incoming_df, spec).write.parquet(rejected_path)
    if (
        count := batch.sparkSession.read.schema(to_ddl(_rejected_schema(spec)))
        .parquet(rejected_path)
        .count()
    ):
        _log.warning(
            "refused %d %s rows that lack a required value; see %s",
            count,
            spec.name,
            rejected_path,
        )


def _rejected_schema(spec: DimensionSpec) -> Schema:
    return {"load_seq": "bigint", **spec.schema, "missing_columns": "array<string>"}
