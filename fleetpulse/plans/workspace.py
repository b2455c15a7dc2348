"""Spark sessions sized to a query's input, and temporary stores for queries that modify tables."""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetpulse.runtime import broadcast_if_small, run_concurrently, get_sized_session
from fleetpulse.schemas import Schema
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import read_table, table_bytes

Query = Callable[..., DataFrame]


def with_sized_session(*schemas: Schema) -> Callable[[Query], Query]:
    """Run the decorated query in a session sized for these tables in `data_dir`. The result is bound to that session."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(
            spark: SparkSession, data_dir: str, *args: object, **kwargs: object
        ) -> DataFrame:
            session = get_sized_session(
                spark, sum(table_bytes(spark, data_dir, schema) for schema in schemas)
            )
            return query(session, data_dir, *args, **kwargs)

        return wrapper

    return decorator


def create_temp_store(spark: SparkSession, data_dir: str, *schemas: Schema) -> Store:
    """Create a temporary store initialized with copies of the given tables from `data_dir`."""
    store = Store.temporary(spark)
    run_concurrently(
        spark,
        *(
            partial(store[schema].overwrite, read_table(spark, data_dir, schema))
            for schema in schemas
        )
    )
    return store


def with_match_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    schema: Schema,
    output_col: str,
    matched: bool = True,
) -> DataFrame:
    """Add `output_col`, set to `matched` for rows whose key exists in `lookup_df` and to `not matched` otherwise."""
    flags_df = broadcast_if_small(
        lookup_df.select(*schema.key, lit(matched).alias(output_col))
    )
    return df.join(flags_df, list(schema.key), "left").fillna(not matched, output_col)
