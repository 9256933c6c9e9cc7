"""Maintain the SCD Type 2 history of the user and product dimensions."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.operators.dimensions import DIMENSION_SPECS, Dimensions
from shoptrail.operators.versioning import (
    first_versions,
    history_schema,
    merge_versions,
)
from shoptrail.session import run_together
from shoptrail.sources.versions import VersionedStore


def initialize_histories(store: VersionedStore, dimensions: Dimensions) -> None:
    """Store the current users and products as their initial versions."""
    if store.complete():
        raise ValueError(
            f"{store.path} holds histories already; merge a batch into them instead"
        )
    _write_histories(store, map(first_versions, dimensions, DIMENSION_SPECS))


def merge_into_histories(
    store: VersionedStore,
    users: DataFrame | None = None,
    products: DataFrame | None = None,
) -> None:
    """Merge new versions from a batch of users, products or both, committing both histories atomically."""
    batches = zip(
        DIMENSION_SPECS, read_histories(store), (users, products), strict=True
    )
    _write_histories(
        store,
        (
            history if batch is None else merge_versions(history, batch, spec)
            for spec, history, batch in batches
        ),
    )


def read_histories(store: VersionedStore) -> Dimensions:
    """Read the full version history of users and products."""
    return Dimensions._make(
        store.read_latest(spec.name, history_schema(spec)) for spec in DIMENSION_SPECS
    )


def _write_histories(store: VersionedStore, histories: Iterable[DataFrame]) -> None:
    with store.create() as version_dir:
        tables = zip(DIMENSION_SPECS, histories, strict=True)
        run_together(
            store.spark,
            *(
                partial(df.write.parquet, f"{version_dir}/{spec.name}")
                for spec, df in tables
            ),
        )
