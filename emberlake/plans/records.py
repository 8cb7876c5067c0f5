"""Record-level cleaning of raw text inputs: date shapes, corrupt JSON, blank fields and
mixed delimiters. Each job takes the raw records as a DataFrame or path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import publish, saved

# Accepted date shapes; a text is good when it ends with one of them (the calendar is
# not checked).
DATE_SHAPES = (r"\d{4}-\d{2}-\d{2}$", r"\d{2}/\d{2}/\d{4}$", r"\d{2}-[A-Za-z]{3}-\d{4}$",
               r"[A-Za-z]{3} \d{2} \d{4}$")


def valid_date_shape(c: str) -> F.Column:
    cond = F.lit(False)
    for shape in DATE_SHAPES:
        cond = cond | F.col(c).rlike(shape)
    return F.coalesce(cond, F.lit(False))


def split_valid_dates(records: DataFrame, text_col: str, out_dir: str | None = None) -> DataFrame:
    """Adds ``valid``; with ``out_dir`` writes good and bad records to separate folders."""
    flagged = records.withColumn("valid", valid_date_shape(text_col))
    if out_dir is not None:
        flagged.write.partitionBy("valid").mode("errorifexists").parquet(out_dir)
    return flagged


def unparsable_json(rows: DataFrame, text_col: str, schema: str, parsed_view: str = "parsed_records") -> DataFrame:
    """Rows whose JSON text does not parse, with the text as ``corrupt_record``.

    The other columns come from the row itself, so an id beside the text stays whole however
    little of the text is left. Rows that parse are saved apart, in the view ``parsed_view``, with
    the fields of ``schema``; a field that a text lacks is null.
    """
    record = F.from_json(text_col, f"{schema}, corrupt_record string", {"columnNameOfCorruptRecord": "corrupt_record"})
    others = [c for c in rows.columns if c != text_col]
    read = saved(rows.select(*others, record.alias("record")), "json-records")
    publish(read.where("record.corrupt_record is null").select("record.*").drop("corrupt_record"), parsed_view)
    return read.where("record.corrupt_record is not null").select(*others, "record.corrupt_record")


def fill_blank_fields(lines: DataFrame, sep: str = ",", col: str = "value") -> DataFrame:
    """Split delimited lines keeping trailing empty fields; blank fields become '0'."""
    parts = F.split(F.col(col), sep, -1)
    filled = F.transform(parts, lambda x: F.when(F.trim(x) == "", F.lit("0")).otherwise(x))
    return lines.select("*", filled.alias("fields"))


def parse_mixed_delimited(lines: DataFrame, n_fields: int, keep: dict[str, int],
                          col: str = "value") -> DataFrame:
    """Lines separated by ',' or '|' (whichever comes first), complete ones projected.

    Lines that do not split into exactly ``n_fields`` are dropped; empty fields become null.
    """
    line = F.col(col)
    comma, pipe = F.instr(line, ","), F.instr(line, "|")
    use_comma = (comma > 0) & ((pipe == 0) | (comma < pipe))
    parts = F.when(use_comma, F.split(line, ",", -1)).otherwise(F.split(line, r"\|", -1))
    out = lines.select(parts.alias("_f")).where(F.size("_f") == n_fields)
    return out.select(*[F.when(F.get("_f", i) == "", None).otherwise(F.get("_f", i)).alias(name)
                        for name, i in keep.items()])
