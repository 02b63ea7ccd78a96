"""Partner JSON-lines files: bind good lines to the transaction schema, quarantine the rest.

Each line is parsed once into a Spark VARIANT (``try_parse_json``), which
keeps JSON types, so a quoted "12.50" and a number 12.50 stay tell-apart and
every rule below is a JVM-side expression.  A line that is empty or not a
JSON object goes to quarantine with its file name and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from ledgerflow import schema as S
from ledgerflow.functions.money import MONEY

_END = "~end of line~"
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def _string(value: Column) -> Column:
    return F.when(_type_of(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _user_id(value: Column, raw_token: Column) -> Column:
    """A JSON integer or an all-digit string, in int range.

    The variant normalises 12.0 to an integral decimal, so the raw token
    text decides whether the number was written as an integer.
    """
    t = _type_of(value)
    as_text = F.try_variant_get(value, "$", "string")
    is_number = t.isin(*_INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    is_int = is_number & raw_token.rlike(r"^-?[0-9]+\z")
    return (
        F.when(is_int, F.try_variant_get(value, "$", "int"))
        .when((t == "STRING") & as_text.rlike(_PLAIN_INTEGER), as_text.try_cast(IntegerType()))
    )


def _amount(value: Column) -> Column:
    t = _type_of(value)
    as_text = F.try_variant_get(value, "$", "string")
    is_number = t.isin(*_INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return (
        F.when(is_number, F.try_variant_get(value, "$", "decimal(12,2)"))
        .when((t == "STRING") & as_text.rlike(_PLAIN_DECIMAL), as_text.try_cast(MONEY))
    )


def _tx_date(value: Column) -> Column:
    text = _string(value)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd").cast(DateType()))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse payload lines; adds ``_v`` (the parsed object, null when malformed) and ``well_formed``.

    The parser ignores what follows the first value.  A line is therefore
    parsed as the first item of a list with an end mark as the second, so
    text or another object after the first one makes the line malformed.
    An object that repeats a key is malformed as well.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',"{_END}"]')))
    parsed = lines.withColumn("_list", framed).withColumn("_v", F.try_variant_get("_list", "$[0]", "variant"))
    whole = F.try_variant_get("_list", "$[1]", "string") == _END
    return parsed.withColumn(
        "well_formed", F.coalesce(whole & F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    ).drop("_list")


def bind_lines(parsed: DataFrame, *also: str) -> DataFrame:
    """Bind parsed lines to the transaction columns.

    Keys bind by exact name and unknown keys are ignored.  Strings bind only
    from JSON strings; user_id from a JSON integer or an all-digit string in
    int range; amount from a JSON number or a plain decimal string, rounded
    half-up to 2 places; tx_date from 'yyyy-mm-dd' text that is a real date.
    A missing currency becomes PLN.  The columns ``also`` are carried along.
    """
    v = F.col("_v")

    def get(key: str) -> Column:
        return F.variant_get(v, f"$.{key}", "variant")

    return parsed.select(
        "file_name",
        "line_no",
        _string(get("tx_id")).alias("tx_id"),
        _user_id(get("user_id"), F.get_json_object("payload", "$.user_id")).alias("user_id"),
        _amount(get("amount")).alias("amount"),
        F.coalesce(_string(get("currency")), F.lit(S.DEFAULT_CURRENCY)).alias("currency"),
        _string(get("merchant")).alias("merchant"),
        _string(get("category")).alias("category"),
        _tx_date(get("tx_date")).alias("tx_date"),
        "landed_at",
        *also,
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are empty or not a JSON object, with file name and line number."""
    return parsed.where(~F.col("well_formed")).select("file_name", "line_no", "payload", "landed_at")


def ingest_payloads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bound rows, quarantined lines) of partner payload lines."""
    parsed = parse_lines(lines)
    return bind_lines(parsed.where(F.col("well_formed"))), malformed_lines(parsed)


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Per partner file: lines, malformed lines and the first malformed line number."""
    parsed = parse_lines(lines)
    bad = ~F.col("well_formed")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("malformed_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_malformed_line"),
        F.min("landed_at").alias("landed_at"),
    )
