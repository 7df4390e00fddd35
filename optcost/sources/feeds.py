"""Sales and cost drop files: validation, quarantine, typed tables and CSV scans.

Drop files are either stored as physical lines (the ``feed_lines`` table:
file name, line number, text) or read from storage; both go through the
record engine in ``optcost.sources.records``.  Validation never stops on a
bad record: every record is checked in one pass and the bad ones come back
with a reason, while the good ones go on to the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.sources.records import (
    FILE_NAME,
    FILE_PATH,
    LINE_NO,
    RECORD,
    assemble_records,
    field_value,
    is_missing_token,
    number_lines,
    parse_decimal,
    parse_records,
)

#: File-name prefixes of the two kinds of drop file.
SALES_FILE_PREFIX = "base_data_"
COST_FILE_PREFIX = "options_data_"

#: Header of a sales drop file, and of a cost drop file.
SALES_FILE_COLUMNS = [S.VIN, S.OPTIONS_CODE, S.MODEL_TEXT, S.SALES_PRICE, S.DEALER_CODE, S.MARKET, S.SOLD_AT]
COST_FILE_COLUMNS = [S.OPTIONS_CODE, S.MODEL, S.MATERIAL_COST]


def _is_sales_file(col: str = FILE_NAME) -> F.Column:
    return F.col(col).startswith(SALES_FILE_PREFIX)


def _is_cost_file(col: str = FILE_NAME) -> F.Column:
    return F.col(col).startswith(COST_FILE_PREFIX)


def feed_records(lines: DataFrame) -> DataFrame:
    """Parsed records of drop-file lines, each with its file's header."""
    return parse_records(assemble_records(lines))


def _position(header: F.Column, name: str) -> F.Column:
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, pos)


def validation_reason(parsed: DataFrame) -> F.Column:
    """The first problem of a data record: too many or too few fields, or a bad number."""
    expected = (
        F.when(_is_sales_file(), F.lit(len(SALES_FILE_COLUMNS)))
        .when(_is_cost_file(), F.lit(len(COST_FILE_COLUMNS)))
        .otherwise(F.size("header"))
    )
    number_pos = F.when(_is_sales_file(), _position(F.col("header"), S.SALES_PRICE)).when(
        _is_cost_file(), _position(F.col("header"), S.MATERIAL_COST)
    )
    value = field_value(F.col("fields"), number_pos, tokens_to_null=False)
    bad_number = (
        number_pos.isNotNull()
        & value.isNotNull()
        & ~F.coalesce(is_missing_token(F.col("fields"), number_pos), F.lit(False))
        & parse_decimal(value).isNull()
    )
    return (
        F.when(F.col("n_fields") > expected, F.lit("too_many_fields"))
        .when(F.col("n_fields") < expected, F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
    )


def feed_validate(lines: DataFrame) -> DataFrame:
    """Every bad record of the drop files, with its first line number, reason and text."""
    parsed = feed_records(lines).filter(~F.col("is_header"))
    checked = parsed.withColumn("reason", validation_reason(parsed))
    return checked.filter(F.col("reason").isNotNull()).select(FILE_NAME, LINE_NO, "reason", RECORD)


def parse_utc_timestamp(value: F.Column) -> F.Column:
    """'YYYY-MM-DD HH:MM:SS' as that UTC time, 'YYYY-MM-DD' as midnight UTC, else null."""
    full = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    day = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return (
        F.when(full, F.try_to_timestamp(F.concat(value, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))
        .when(day, F.try_to_timestamp(F.concat(value, F.lit(" +00:00")), F.lit("yyyy-MM-dd XXX")))
    )


def typed_sales_records(parsed: DataFrame, timestamps: bool = True) -> DataFrame:
    """Sales records as typed rows: file name, first line number and the seven sales fields.

    Missing-value tokens become null, text is kept as it is, the price is
    the number the field spells, and the sale time is parsed as UTC (or kept
    as text with ``timestamps=False``).
    """
    return _typed(parsed.filter(_is_sales_file()), SALES_FILE_COLUMNS, timestamps)


def typed_cost_records(parsed: DataFrame) -> DataFrame:
    """Cost records as typed rows: file name, first line number and the three cost fields."""
    return _typed(parsed.filter(_is_cost_file()), COST_FILE_COLUMNS)


def _typed(parsed: DataFrame, names: list[str], timestamps: bool = True) -> DataFrame:
    def text(name: str) -> F.Column:
        return field_value(F.col("fields"), _position(F.col("header"), name))

    cols = [F.col(FILE_NAME), F.col(LINE_NO)]
    for name in names:
        if name in (S.SALES_PRICE, S.MATERIAL_COST):
            cols.append(parse_decimal(text(name)).alias(name))
        elif name == S.SOLD_AT and timestamps:
            cols.append(parse_utc_timestamp(text(name)).alias(name))
        else:
            cols.append(text(name).alias(name))
    return parsed.select(*cols)


def feed_to_table(lines: DataFrame) -> DataFrame:
    """The sales drop files as a typed table, without the records validation quarantines."""
    parsed = feed_records(lines).filter(_is_sales_file() & ~F.col("is_header"))
    good = parsed.filter(validation_reason(parsed).isNull())
    return typed_sales_records(good)


def profile_fields(lines: DataFrame) -> DataFrame:
    """What the columns of the drop files hold, to be read before types are chosen for them.

    One row per kind of file present (``base`` for sales, ``options`` for
    costs) and column, over all files of the kind: ``records``, ``missing``
    values, ``distinct_values`` and ``numbers`` among the others, how the
    column ``reads_as`` (``number`` if all are, ``text`` if any is not,
    ``empty`` without values), and its most frequent value, the smallest by
    code point among equals.  Records with too many or too few fields are left
    out.  A column that a file's header lacks is missing in its records.

    Values are counted first, so a column is summed up from one row per
    distinct value, however often the most frequent one occurs.
    """
    kinds = {"base": (_is_sales_file(), SALES_FILE_COLUMNS), "options": (_is_cost_file(), COST_FILE_COLUMNS)}
    kind, names = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    for label, (belongs, columns) in kinds.items():
        kind = F.when(belongs, F.lit(label)).otherwise(kind)
        names = F.when(belongs, F.array(*map(F.lit, columns))).otherwise(names)

    parsed = feed_records(lines).filter(~F.col("is_header") & (F.col("n_fields") == F.size(names)))
    named = F.transform(names, lambda name: F.struct(name.alias("field_name"), field_value(F.col("fields"), _position(F.col("header"), name)).alias("value")))
    values = parsed.select(kind.alias("kind"), F.explode(named).alias("f")).select("kind", "f.*")
    counted = values.groupBy("kind", "field_name", "value").agg(F.count("*").alias("n"))

    present, n = F.col("value").isNotNull(), F.col("n")
    number = parse_decimal(F.col("value")).isNotNull()
    found = counted.groupBy("kind", "field_name").agg(
        F.sum(n).alias("records"),
        F.sum(F.when(~present, n)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(number, n)).alias("numbers"),
        F.min(F.when(present, F.struct((-n).alias("n"), "value"))).alias("top"),
    )
    columns = lines.select(kind.alias("kind"), names.alias("names")).filter("kind IS NOT NULL").distinct()
    columns = columns.select("kind", F.explode("names").alias("field_name"))
    count = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("records", "missing", "distinct_values", "numbers")}
    values_left = count["records"] - count["missing"]
    return columns.join(found, ["kind", "field_name"], "left").select(
        "kind",
        "field_name",
        *[value.alias(name) for name, value in count.items()],
        F.when(values_left == 0, "empty").when(count["numbers"] == values_left, "number").otherwise("text").alias("reads_as"),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0).cast("long")).alias("top_count"),
    )


def csv_scan(spark: SparkSession, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Read sales drop files from storage as typed rows; report the files that fail to parse.

    A file fails when any of its records has more fields than its header;
    such a file yields no rows.  Short records are padded with nulls.
    Returns ``(rows, failures)``; failures hold ``file_name`` and ``reason``.
    """
    lines = number_lines(spark, paths)
    parsed = parse_records(assemble_records(lines, FILE_PATH), FILE_PATH)
    parsed = parsed.withColumn(FILE_NAME, F.element_at(F.split(F.col(FILE_PATH), "/"), -1))
    data = parsed.filter(~F.col("is_header"))
    too_long = F.col("n_fields") > F.size("header")
    failures = (
        data.groupBy(FILE_PATH, FILE_NAME)
        .agg(F.count_if(too_long).alias("_long"))
        .filter(F.col("_long") > 0)
        .select(FILE_NAME, F.lit("record longer than header").alias("reason"), F.col(FILE_PATH).alias("_failed"))
    )
    from optcost.operators.joins import broadcast_if_small

    failed = broadcast_if_small(failures.select("_failed"))
    kept = data.join(failed, F.col(FILE_PATH) == F.col("_failed"), "left_anti")
    return typed_sales_records(kept, timestamps=False), failures.drop("_failed")
