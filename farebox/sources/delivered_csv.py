"""Trip files delivered as CSV text, whole in one row each.

Files differ in column order, header spelling and line ends, so fields are
looked up under their header name, file by file.  Spark's CSV parser splits the
lines; a field may not hold a line break.  A file is read by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared columns of a trip record and their types.
TRIP_COLUMNS = {
    "VendorID": "bigint", "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint", "trip_distance": "double", "RatecodeID": "bigint", "store_and_fwd_flag": "string",
    "PULocationID": "bigint", "DOLocationID": "bigint", "payment_type": "bigint", "fare_amount": "double",
    "extra": "double", "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double",
    "improvement_surcharge": "double", "total_amount": "double", "congestion_surcharge": "double",
    "ehail_fee": "double", "trip_type": "bigint",
}

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Fields a line is split into, at most; a header may have one less.
MOST_FIELDS = 64
# Put behind a line as its last field, so that its place tells how many there are.
LINE_END = "\x01"


def split_line(line: Column) -> Column:
    """The line as a struct of ``MOST_FIELDS`` texts, NULL beyond its end."""
    schema = ", ".join(f"f{i} string" for i in range(MOST_FIELDS))
    return F.from_csv(F.concat(line, F.lit("," + LINE_END)), F.lit(schema), {"mode": "PERMISSIVE", "escape": '"'})


def field_count(fields: Column) -> Column:
    """Fields of a split line; one with an open quote has those before it and itself."""
    end = F.array_position(fields, LINE_END)
    return F.when(end > 0, end - 1).otherwise(F.size(F.array_compact(fields))).cast("int")


def computed_once(*columns: Column) -> Column:
    """The columns as generated ones.  Spark copies a projected expression into
    every later filter on what comes from it, which for the parser is huge."""
    return F.inline(F.array(F.struct(*columns)))


def numeral(text: Column) -> Column:
    """A field without outer blanks if it is written as a number, else NULL."""
    value = F.trim(text)
    return F.when(value.rlike(NUMBER), value)


def typed(text: Column, number: Column, kind: str) -> Column:
    """A field as its declared type, NULL if it does not fit: 1.0 is a whole
    number, 1.5 and 1,204.50 are none.  ``number`` is its ``numeral``."""
    if kind == "string":
        return text
    if kind == "timestamp_ntz":
        value = F.trim(text)
        return F.when(value.rlike(TIME), value.try_cast("timestamp_ntz"))
    if kind == "double":
        return number.try_cast("double")
    exact = number.try_cast("decimal(38,9)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def with_header(files: DataFrame, body: str) -> DataFrame:
    """The other columns of ``files``, its ``__lines``, the place of the header
    among them (``__header``, from 1) and the header's ``__names``: lower case,
    without outer blanks and service prefix."""
    others = [c for c in files.columns if c != body]
    lines = files.select(*others, F.split(F.col(body), "\r?\n").alias("__lines"))
    placed = lines.withColumn("__header", F.array_position(F.transform("__lines", lambda x: F.trim(x) != ""), True).cast("int"))
    header = placed.withColumn("__split", split_line(F.get("__lines", F.col("__header") - 1)))
    fields = header.select(*others, "__lines", "__header", F.array("__split.*").alias("__fields"))
    too_wide = F.raise_error(F.lit(f"a delivered file has {MOST_FIELDS} columns or more")).cast("int")
    n = F.when(field_count(F.col("__fields")) < MOST_FIELDS, field_count(F.col("__fields"))).otherwise(too_wide)
    named = F.transform(
        F.slice("__fields", F.lit(1), n), lambda x: F.regexp_replace(F.lower(F.trim(F.coalesce(x, F.lit("")))), "^[tl]pep_", "")
    )
    names = F.when(F.col("__header") > 0, named).otherwise(F.array())
    return fields.select(*others, "__lines", "__header", computed_once(names.alias("__names")))


def split_records(files: DataFrame, body: str, wanted: Sequence[str] = ()) -> DataFrame:
    """One row per record: the other columns of ``files``, ``line_no`` (the header
    is usually line 1, and blank lines count), ``raw_line``, ``__names``,
    ``__places`` (of the ``wanted`` names among them, from 0), ``__fields`` and
    ``__surplus``, how many fields the record has beyond its header's."""
    others = [c for c in files.columns if c != body]
    places = F.array(*[F.nullif(F.array_position("__names", name.lower()), F.lit(0)).cast("int") - 1 for name in wanted])
    # Looked up before the lines are dealt out, so once a file and not for every record.
    placed = with_header(files, body).select(*others, "__names", places.alias("__places"), "__header", "__lines")
    lines = placed.select(
        *others, "__names", "__places", "__header", F.posexplode("__lines").alias("__at", "raw_line")
    )
    records = lines.where((F.col("__at") >= F.col("__header")) & (F.trim("raw_line") != ""))
    split = records.withColumn("__split", split_line(F.col("raw_line"))).withColumn("__all", F.array("__split.*"))
    once = computed_once(
        F.slice("__all", F.lit(1), field_count(F.col("__all"))).alias("__fields"),
        (field_count(F.col("__all")) - F.size("__names")).alias("__surplus"),
    )
    return split.select(
        *others, (F.col("__at") + 1).cast("bigint").alias("line_no"), "raw_line", "__names", "__places", once
    )


def parse_records(files: DataFrame, body: str, extra_columns: Sequence[str] = ()) -> DataFrame:
    """One row per record: the other columns of ``files``, ``line_no``,
    ``raw_line``, the declared columns, ``extra_columns`` as text,
    ``lacks_fields``, and ``faults``: "field_count" if the record has more or
    fewer fields than its header, and each declared column whose value does not
    fit, with that value.

    Lenient: surplus fields are ignored; missing, empty and unfit ones are NULL.
    """
    others = [c for c in files.columns if c != body]
    place = [*others, "line_no", "raw_line"]
    wanted = [*TRIP_COLUMNS, *extra_columns]
    # Fields are found and checked in lists, not column by column: the JVM leaves
    # generated methods of over 8,000 bytes uncompiled, which costs far more.
    found = F.transform(F.transform("__places", lambda at: F.get("__fields", at)), lambda text: F.when(text != "", text))
    listed = split_records(files, body, wanted).select(*place, "__surplus", found.alias("__found"))
    checked = listed.select(*place, "__surplus", "__found", F.transform("__found", numeral).alias("__numbers"))
    text, number = ({c: F.get(column, F.lit(i)) for i, c in enumerate(wanted)} for column in ("__found", "__numbers"))
    values = checked.select(
        *place, "__surplus", *[typed(text[c], number[c], kind).alias(c) for c, kind in TRIP_COLUMNS.items()],
        *[text[c].alias(c) for c in extra_columns], *[text[c].alias(f"__{c}") for c in TRIP_COLUMNS],
    )
    faults = F.array_compact(F.array(
        F.when(F.col("__surplus") != 0, F.struct(F.lit("field_count").alias("fault"), F.lit(None).cast("string").alias("value"))),
        *[
            F.when(F.col(f"__{c}").isNotNull() & F.col(c).isNull(), F.struct(F.lit(c).alias("fault"), F.col(f"__{c}").alias("value")))
            for c in TRIP_COLUMNS
        ],
    ))
    return values.select(
        *place, *TRIP_COLUMNS, *extra_columns, (F.col("__surplus") < 0).alias("lacks_fields"), faults.alias("faults")
    )


def read_records(files: DataFrame, body: str) -> DataFrame:
    """One row per record: the other columns of ``files``, the declared columns
    and ``strict_ok``, whether the record is without faults."""
    parsed = parse_records(files, body).withColumn("strict_ok", F.size("faults") == 0)
    return parsed.drop("line_no", "raw_line", "lacks_fields", "faults")


def read_records_strictly(files: DataFrame, body: str) -> DataFrame:
    """The same records, but one that does not fit its header or types fails the job."""
    records = read_records(files, body)
    failure = F.raise_error(F.lit("a delivered trip record does not fit its declared columns")).cast("boolean")
    return records.where(F.when(F.col("strict_ok"), True).otherwise(failure)).drop("strict_ok")


def infer_types(files: DataFrame, body: str) -> DataFrame:
    """Per file and header column: the other columns of ``files``,
    ``column_name``, ``filled`` (records with a value there) and
    ``inferred_type``, the narrowest type that all its values fit; NULL if it
    has none.  Repeats of a header name count as one column."""
    others = [c for c in files.columns if c != body]
    headers = with_header(files, body).select(*others, F.explode("__names").alias("column_name"), F.lit(None).cast("string").alias("value"))
    fields = split_records(files, body).select(*others, F.explode(F.arrays_zip(
        F.col("__names").alias("name"), F.slice("__fields", F.lit(1), F.size("__names")).alias("value")
    )).alias("f")).select(*others, F.col("f.name").alias("column_name"), "f.value")
    value = F.when(F.col("value") != "", F.col("value"))
    fits = {
        "bigint": value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike("^-?[0-9]+([.][0-9]+)?$"),
        "timestamp_ntz": value.rlike(TIME) & value.try_cast("timestamp_ntz").isNotNull(),
    }
    found = headers.unionByName(fields).groupBy(*others, "column_name").agg(
        F.count(value).alias("filled"), *[F.bool_and(F.when(value.isNotNull(), test)).alias(f"__{kind}") for kind, test in fits.items()]
    )
    kind = F.when(F.col("filled") == 0, F.lit(None).cast("string"))
    for name in fits:
        kind = kind.when(F.col(f"__{name}"), name)
    return found.select(*others, "column_name", "filled", kind.otherwise("string").alias("inferred_type"))
