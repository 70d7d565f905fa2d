"""Helpers for creating, combining and configuring DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlake.session import clone_session


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given ``columns`` of all tables, tagging each row with its source ``table_name``."""
    return union_by_name(
        df.select(F.lit(table).alias("table_name"), *columns)
        for table, df in tables.items()
    )


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns and block predicate pushdown, for expensive expressions that are filtered on later.

    Spark pushes each filter below a plain projection, duplicating the expression every time. Filters cannot be
    pushed through ``inline``.
    """
    return df.select(*columns).selectExpr("inline(array(struct(*)))")


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(*keys).agg(*aggregates)`` on high-cardinality keys (millions of groups) given as SQL expressions.

    Packing the keys in a struct bypasses Spark's small first-level hash map, which fills up after the first rows
    and then causes a lookup miss for all others. The keys are unpacked with ``inline`` so that Spark does not collapse
    later expressions into the aggregate: one without codegen support would disable codegen for the whole aggregate.
    """
    aggregated_df = df.groupBy(F.expr(f"struct({', '.join(keys)}) AS _keys")).agg(
        *aggregates
    )
    return aggregated_df.selectExpr("inline(array(_keys))", "* EXCEPT (_keys)")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, as a local relation that is read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    )


def with_spark_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session with ``conf`` applied. A union runs in the session of its left side."""
    return create_empty_df(clone_session(df.sparkSession, conf), df.schema).union(df)


def with_shuffle_partitions(df: DataFrame, nb_partitions: int) -> DataFrame:
    """Bind ``df`` to a session in which each shuffle produces ``nb_partitions`` partitions (at least one).

    Unlike ``repartition``, this preserves partial aggregation before the shuffle.
    """
    shuffle_conf = {"spark.sql.shuffle.partitions": str(max(nb_partitions, 1))}
    return with_spark_conf(
        df, {**shuffle_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
