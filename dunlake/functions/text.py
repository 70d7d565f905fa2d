"""Column expressions for cleaning raw text values.

The expressions are built as SQL strings from a column name: a table has dozens of text columns, and parsing one
expression is much cheaper than building the same tree through individual Py4J calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlake.functions.names import quoted

# Placeholders that the source uses for missing values (case-insensitive).
NULL_PLACEHOLDERS = ("", "null", "n/a", "na", "none", "-", "undefined")
# Trailing junk characters left by the source's export.
JUNK_SUFFIX = "#@!"
# Columns whose name contains one of these are categorical, so the case of their values is not significant.
CATEGORY_HINTS = (
    "statut",
    "email",
    "categorie",
    "segment",
    "type",
    "genre",
    "etat",
    "mode",
)


def _is_mojibake_sql(value: str) -> str:
    # The first non-ASCII character must start a UTF-8 sequence, and all characters must be Latin-1 or `encode` raises.
    pattern = r"\A[\x00-\x7F]*+[\xC2-\xF4][\x80-\xBF][\x00-\xFF]*+\z"
    return f"(octet_length({value}) > length({value}) AND {value} RLIKE r'{pattern}')"


def _fix_mojibake_sql(value: str) -> str:
    decoded = f"try_validate_utf8(CAST(encode({value}, 'ISO-8859-1') AS STRING))"
    return f"coalesce(IF({_is_mojibake_sql(value)}, {decoded}, NULL), {value})"


def _is_null_placeholder_sql(value: str) -> str:
    placeholders = ", ".join(
        f"'{placeholder.upper()}'" for placeholder in NULL_PLACEHOLDERS
    )
    return f"(length({value}) <= {max(map(len, NULL_PLACEHOLDERS))} AND upper({value}) IN ({placeholders}))"


def _may_need_cleaning_sql(value: str) -> str:
    junk_checks = [
        f"contains({value}, '{substring}')" for substring in (*JUNK_SUFFIX, "  ")
    ]
    padding_checks = [f"startswith({value}, ' ')", f"endswith({value}, ' ')"]
    return " OR ".join(
        [
            *junk_checks,
            *padding_checks,
            _is_mojibake_sql(value),
            _is_null_placeholder_sql(value),
        ]
    )


def _clean_text_sql(value: str) -> str:
    junk_class = f"[{JUNK_SUFFIX}]"
    normalised = f"trim(regexp_replace(trim({_fix_mojibake_sql(value)}), '(?<!{junk_class}){junk_class}++$| (?= )', ''))"
    # The single-element `transform` binds the normalised value so that it is evaluated once. It also keeps this rare
    # branch out of codegen, where repeating it for every column makes the method too large for the JIT compiler.
    cleaned = f"transform(array({normalised}), tidy -> IF({_is_null_placeholder_sql('tidy')}, NULL, tidy))[0]"
    return f"IF({_may_need_cleaning_sql(value)}, {cleaned}, {value})"


def repair_encoding(name: str) -> Column:
    """Fix one layer of mojibake (UTF-8 decoded as Latin-1): ``CafÃ©`` becomes ``Café``.

    A value is left unchanged unless the whole string was mis-decoded this way.
    """
    return F.expr(_fix_mojibake_sql(quoted(name)))


def may_need_cleaning(name: str) -> Column:
    """Return a cheap predicate that matches every value ``clean_text`` changes, with few false positives."""
    return F.expr(_may_need_cleaning_sql(quoted(name)))


def clean_text(name: str) -> Column:
    """Repair the encoding, trim, strip one junk suffix, collapse repeated spaces and convert placeholders to null."""
    return F.expr(_clean_text_sql(quoted(name)))


def is_categorical(name: str) -> bool:
    """Return whether the name indicates a categorical column, whose values are lower-cased."""
    return any(hint in name.lower() for hint in CATEGORY_HINTS)


def clean_column(name: str, may_nest: bool = False) -> Column:
    """Apply ``clean_text``, keeping the column name and lower-casing the values if the column is categorical.

    Set ``may_nest`` for a column that mixes text with JSON objects or arrays; the JSON values are left unchanged.
    """
    value = quoted(name)
    cleaned = (
        f"lower({_clean_text_sql(value)})"
        if is_categorical(name)
        else _clean_text_sql(value)
    )
    if may_nest:
        is_json = f"json_object_keys({value}) IS NOT NULL OR json_array_length({value}) IS NOT NULL"
        cleaned = f"IF(left({value}, 1) || right({value}, 1) IN ('{{}}', '[]') AND ({is_json}), {value}, {cleaned})"
    return F.expr(f"{cleaned} AS {value}")
