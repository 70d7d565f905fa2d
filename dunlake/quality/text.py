"""Data quality reports on how cleaning and type casting affect raw text, per value and per column.

Values are aggregated before cleaning, so each distinct value is cleaned only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.catalog import TABLES
from dunlake.functions.casts import as_amount, as_date, as_int
from dunlake.functions.names import quoted, get_string_columns
from dunlake.functions.text import (
    clean_text,
    is_categorical,
    may_need_cleaning,
    repair_encoding,
)
from dunlake.operators.frames import (
    aggregate_by,
    select_without_pushdown,
    union_by_name,
)
from dunlake.plans.cleaning import load_current
from dunlake.sources.archive import read_archives

# Name and free-text columns, where encoding errors appear.
FREE_TEXT_COLUMNS = {"clients": ("nom", "prenom"), "litiges": ("motif",)}
# Numeric and date columns used in client mart calculations.
TYPED_COLUMNS = {
    "factures": ("montant_total", "date_echeance"),
    "paiements": ("montant_paye",),
    "impayes": ("montant_impaye", "jours_retard"),
    "dossiers_recouvrement": ("montant_total_dette",),
}


class _UnpivotedText:
    """Text columns (all by default) of several tables, unpivoted to one ``raw_value`` per source row and column.

    The source column is encoded as an integer, since its table and column names would be longer than most values.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        columns: Mapping[str, Sequence[str]] | None = None,
    ):
        self._columns: list[tuple[str, str]] = []
        unpivoted_dfs = []
        for table, df in tables.items():
            names = columns[table] if columns else get_string_columns(df)
            stack_args = ", ".join(
                f"{index}, {quoted(name)}"
                for index, name in enumerate(names, len(self._columns))
            )
            unpivoted_dfs.append(
                df.selectExpr(
                    f"stack({len(names)}, {stack_args}) AS (column_number, raw_value)"
                )
            )
            self._columns += [(table, name) for name in names]
        self._rows = union_by_name(unpivoted_dfs)

    def is_category(self) -> Column:
        """Return whether a value's source column is categorical, and therefore lowercased by cleaning."""
        return F.lit([is_categorical(name) for _, name in self._columns])[
            F.col("column_number")
        ]

    def counted(self, condition: Column | str = "true") -> DataFrame:
        """Return the distinct values of each column, with their row counts in ``nb_rows``."""
        return aggregate_by(
            self._rows.filter(condition),
            ["column_number", "raw_value"],
            F.count("*").alias("nb_rows"),
        )

    def cleaned(self, condition: Column | str = "true") -> DataFrame:
        """Return the value counts from ``counted`` with an added ``clean_value`` column."""
        values_df = select_without_pushdown(
            self.counted(condition), "*", clean_text("raw_value").alias("clean_value")
        )
        normalized_value = F.when(self.is_category(), F.lower("clean_value")).otherwise(
            F.col("clean_value")
        )
        return values_df.withColumn("clean_value", normalized_value)

    def every_column(self) -> DataFrame:
        """Return one row per ``column_number``."""
        return self._rows.sparkSession.range(
            len(self._columns), numPartitions=1
        ).selectExpr("int(id) AS column_number")

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``column_number`` with the corresponding ``table_name`` and ``column_name``."""
        table_name, column_name = (
            F.lit(list(names))[F.col("column_number")] for names in zip(*self._columns)
        )
        return df.select(
            table_name.alias("table_name"), column_name.alias("column_name"), "*"
        ).drop("column_number")


def find_changed_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw text value that cleaning changes, with its cleaned value and row count."""
    unpivoted = _UnpivotedText(tables)
    # Most values are already-clean IDs and dates; filter them out first to keep them out of the shuffle.
    candidates_df = unpivoted.cleaned(
        unpivoted.is_category() | may_need_cleaning("raw_value")
    )
    changed_df = candidates_df.filter("NOT raw_value <=> clean_value")
    return unpivoted.named(
        changed_df.select("column_number", "raw_value", "clean_value", "nb_rows")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, null placeholders, encoding repairs, changes and distinct raw and clean values per text column."""
    unpivoted = _UnpivotedText(tables)
    conditions = {
        "nb_rows": F.lit(True),
        "nb_null": F.expr("raw_value IS NULL"),
        "nb_disguised": F.expr("raw_value IS NOT NULL AND clean_value IS NULL"),
        "nb_repaired": repair_encoding("raw_value") != F.col("raw_value"),
        "nb_changed": F.expr("NOT raw_value <=> clean_value"),
    }
    # Add a zero-count row per column so that columns of empty tables still appear in the profile.
    values_df = union_by_name(
        [unpivoted.cleaned(), unpivoted.every_column().withColumn("nb_rows", F.lit(0))]
    )
    value_stats_df = aggregate_by(
        values_df,
        ["column_number", "clean_value"],
        *[
            F.sum(F.when(condition, F.col("nb_rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
        F.count("raw_value").alias("nb_distinct_raw"),
    )
    column_stats_df = value_stats_df.groupBy("column_number").agg(
        *[F.sum(name).alias(name) for name in (*conditions, "nb_distinct_raw")],
        F.count("clean_value").alias("nb_distinct_clean"),
    )
    return unpivoted.named(column_stats_df)


def clean_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived text value that cleaning changes, with its cleaned value."""
    return find_changed_values(read_archives(spark, data_dir, *TABLES))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of every archived text column."""
    return profile_columns(read_archives(spark, data_dir, *TABLES))


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the encoding of raw names and dispute text; ``still_garbled`` flags text that was misdecoded twice."""
    unpivoted = _UnpivotedText(
        read_archives(spark, data_dir, *FREE_TEXT_COLUMNS), FREE_TEXT_COLUMNS
    )
    values_df = unpivoted.named(unpivoted.counted("raw_value IS NOT NULL"))
    return values_df.withColumn("repaired", repair_encoding("raw_value")).select(
        "column_name",
        "raw_value",
        "repaired",
        F.expr("repaired != raw_value AS changed"),
        (repair_encoding("repaired") != F.col("repaired")).alias("still_garbled"),
        "nb_rows",
    )


def cast_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver text value used in client mart calculations, with its parsed amount, integer or date."""
    unpivoted = _UnpivotedText(
        load_current(spark, data_dir, *TYPED_COLUMNS), TYPED_COLUMNS
    )
    column_name = F.col("column_name")
    return unpivoted.named(unpivoted.counted("raw_value IS NOT NULL")).select(
        "column_name",
        F.col("raw_value").alias("text_value"),
        F.when(column_name.startswith("montant"), as_amount("raw_value")).alias(
            "as_amount"
        ),
        F.when(column_name.startswith("jours"), as_int("raw_value")).alias("as_int"),
        F.when(column_name.startswith("date"), as_date("raw_value")).alias("as_date"),
        "nb_rows",
    )
