"""Values of quarantined lines that are only written in another format, and bronze with them.

Two columns are repaired: times written ``dd/MM/yyyy HH:mm``, and amounts written ``$40.00`` or
``1.234,56``.  Nothing else is guessed, so an amount such as ``N/A`` stays bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.schema import BRONZE_COLUMNS, SOURCE_FILE, TRANSACTION_COLUMNS, TRANSACTION_DDL
from txnlake.sources.landing import CSV_OPTIONS, clean_line, text_fields

DAY_FIRST_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
DOLLAR_AMOUNT = r"^\$[0-9]+(\.[0-9]+)?\z"
COMMA_AMOUNT = r"^[0-9]{1,3}(\.[0-9]{3})*,[0-9]{2}\z"

# True for bronze rows that a repair may concern; it never is NULL.
UNREAD_SQL = "(amt IS NULL OR trans_date_trans_time IS NULL)"


def repaired_time(text: Column) -> Column:
    """The UTC time that a day-first text states; NULL for other texts and impossible dates."""
    return F.when(text.rlike(DAY_FIRST_TIME), F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm")))


def repaired_amount(text: Column) -> Column:
    """The amount that a text with a dollar sign or a decimal comma states, else NULL."""
    return (F.when(text.rlike(DOLLAR_AMOUNT), F.substr(text, F.lit(2)))
             .when(text.rlike(COMMA_AMOUNT), F.translate(text, ",.", ".")).cast("double"))


REPAIRS = {"trans_date_trans_time": repaired_time, "amt": repaired_amount}


def repaired_lines(quarantined: DataFrame) -> DataFrame:
    """The quarantined lines with at least one repaired column: ``line_id``, ``file_path``,
    ``line_no``, ``repaired`` and ``still_bad`` (column names), ``faulty_row`` (the row as ingest
    reads it) and ``repaired_row``.

    ``quarantined`` is from `sources.landing.bad_lines`, with the ``line`` itself.
    """
    fields = quarantined.withColumns({"text": text_fields(clean_line(F.col("line"))),
                                      "read": F.from_csv(clean_line(F.col("line")), TRANSACTION_DDL, CSV_OPTIONS)})
    fixed = fields.withColumns({
        f"fixed_{name}": F.when(F.array_contains("bad_fields", name), repair(F.col("text")[TRANSACTION_COLUMNS.index(name)]))
        for name, repair in REPAIRS.items()})
    names = F.array_compact(F.array(*[F.when(F.col(f"fixed_{name}").isNotNull(), F.lit(name)) for name in REPAIRS]))
    source = F.col("file_path").alias(SOURCE_FILE)
    read = {name: F.col("read")[name] for name in TRANSACTION_COLUMNS}
    better = read | {name: F.coalesce(f"fixed_{name}", read[name]) for name in REPAIRS}
    return (fixed.withColumn("repaired", names).where(F.size("repaired") > 0)
                 .select("line_id", "file_path", "line_no", "repaired", F.array_except("bad_fields", "repaired").alias("still_bad"),
                         F.struct(*[c.alias(name) for name, c in read.items()], source).alias("faulty_row"),
                         F.struct(*[c.alias(name) for name, c in better.items()], source).alias("repaired_row")))


def still_quarantined(quarantined: DataFrame, repairs: DataFrame) -> DataFrame:
    """The quarantined lines that have a fault left, with the columns that are still bad."""
    left = F.array_except("bad_fields", F.coalesce("repaired", F.array().cast("array<string>")))
    return (quarantined.join(repairs.select("line_id", "repaired"), "line_id", "left")
                       .withColumn("bad_fields", left)
                       .where((F.size("bad_fields") > 0) | (F.col("field_count") != len(TRANSACTION_COLUMNS)))
                       .select(*quarantined.columns))


def with_repairs(bronze: DataFrame, repairs: DataFrame) -> DataFrame:
    """Bronze with each repaired row in place of one faulty row.

    Only rows without an amount or a time are compared; all others pass without a shuffle.
    """
    return (bronze.where(f"NOT {UNREAD_SQL}")
                  .union(bronze.where(UNREAD_SQL).exceptAll(repairs.select("faulty_row.*")))
                  .union(repairs.select("repaired_row.*")).select(*BRONZE_COLUMNS))


def with_repairs_sql(bronze: str, repairs: str) -> str:
    """The same as `with_repairs` in SQL, for a query text and a table."""
    return (f"SELECT * FROM ({bronze}) WHERE NOT {UNREAD_SQL} "
            f"UNION ALL (SELECT * FROM ({bronze}) WHERE {UNREAD_SQL} EXCEPT ALL SELECT faulty_row.* FROM {repairs}) "
            f"UNION ALL SELECT repaired_row.* FROM {repairs}")
