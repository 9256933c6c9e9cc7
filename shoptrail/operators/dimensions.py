"""User and product dimensions: event enrichment and insert-only loading."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from shoptrail import schemas
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import first_per_key


class Dimensions(NamedTuple):
    """A snapshot of both dimension tables."""

    users: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's name, schema and the attribute columns denormalized onto events."""

    name: str
    schema: schemas.Schema
    inherited: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    def attributes(self, dim_df: DataFrame) -> DataFrame:
        """Select the key and attribute columns, prefixing the attributes to avoid collisions with event columns."""
        return dim_df.selectExpr(
            self.key,
            *(f"{column} AS {self.name}_{column}" for column in self.inherited),
        )


USER_SPEC = DimensionSpec(
    "user",
    schemas.USERS,
    (
        "country",
        "city",
        "signup_channel",
        "device_preference",
        "created_at",
        "is_active",
    ),
)
PRODUCT_SPEC = DimensionSpec(
    "product",
    schemas.PRODUCTS,
    ("category", "brand", "price", "currency", "inventory_status", "is_active"),
)
DIMENSION_SPECS = (USER_SPEC, PRODUCT_SPEC)


def enrich_with_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``user_*`` attributes, which are null for signed-out and unknown users. Preserves the row count."""
    return lookup(df, USER_SPEC.attributes(users), USER_SPEC.key)


def enrich_with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``product_*`` attributes, which are null for missing or unknown products. Preserves the row count."""
    return lookup(df, PRODUCT_SPEC.attributes(products), PRODUCT_SPEC.key)


def enrich_with_dimensions(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the attributes of both dimensions."""
    return enrich_with_products(
        enrich_with_users(df, dimensions.users), dimensions.products
    )


def build_missing_attributes_filter(*specs: DimensionSpec) -> str:
    """Build a SQL predicate matching facts with a foreign key that was missing from its dimension at build time."""
    return " OR ".join(
        f"{spec.key} IS NOT NULL AND {spec.name}_{spec.inherited[0]} IS NULL"
        for spec in specs
    )


def fill_missing_attributes(
    facts: DataFrame, dim_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Backfill null dimension attributes on facts, preserving existing values."""
    attributes = spec.attributes(dim_df)
    attribute_cols = [name for name in attributes.columns[1:] if name in facts.columns]
    joined = lookup(
        facts,
        attributes.select(spec.key, struct(*attribute_cols).alias("_found")),
        spec.key,
    )
    return joined.withColumns(
        {name: coalesce(name, f"_found.{name}") for name in attribute_cols}
    ).drop("_found")


def get_rejected_rows(incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return incoming rows with nulls in required columns, listing those columns in ``missing_columns``."""
    return incoming.withColumn("missing_columns", _missing_columns(spec)).filter(
        size("missing_columns") > 0
    )


def get_new_rows(
    current: DataFrame, incoming: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the rows to insert: for each key not in ``current``, the complete row with the lowest ``load_seq``."""
    deduplicated = first_per_key(
        incoming.dropna(subset=list(spec.schema)), [spec.key], ["load_seq"]
    )
    return deduplicated.join(current, spec.key, "left_anti").select(*spec.schema)


def insert_if_absent(
    current: DataFrame, incoming: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the dimension with rows for new keys appended. Existing rows are not updated."""
    return current.unionByName(get_new_rows(current, incoming, spec))


def merge_dimensions(primary: Dimensions, additions: Dimensions) -> Dimensions:
    """Return the ``primary`` dimensions plus the rows of ``additions`` whose keys are not already present."""
    tables = zip(DIMENSION_SPECS, primary, additions, strict=True)
    return Dimensions._make(
        target.unionByName(source.join(target, spec.key, "left_anti"))
        for spec, target, source in tables
    )


def get_active_keys(dim_df: DataFrame, spec: DimensionSpec, n: int = 500) -> DataFrame:
    """Return the first ``n`` keys of a dimension's active rows, in ascending order."""
    keys = dim_df.filter("is_active").select(
        lit(spec.name).alias("dimension"), col(spec.key).alias("active_key")
    )
    return keys.orderBy("active_key").limit(n)


def _missing_columns(spec: DimensionSpec) -> Column:
    return array_compact(
        array(*(when(col(name).isNull(), name) for name in spec.schema))
    )
