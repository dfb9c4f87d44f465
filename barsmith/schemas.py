"""Fixed schemas of the stored and landed tables.

Column names of the bar table are upper case, with the day's low and high
named ``MIN`` and ``MAX``; they are the output schema of every derived table.
"""

from pyspark.sql import types as T

KEY = ["SYMBOL", "DATE"]
PRICE_COLUMNS = ["OPEN", "CLOSE", "MIN", "MAX"]
VALUE_COLUMNS = ["OPEN", "CLOSE", "MIN", "MAX", "VOLUME"]
BAR_COLUMNS = KEY + VALUE_COLUMNS

BAR_SCHEMA = T.StructType(
    [
        T.StructField("SYMBOL", T.StringType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("OPEN", T.DoubleType()),
        T.StructField("CLOSE", T.DoubleType()),
        T.StructField("MIN", T.DoubleType()),
        T.StructField("MAX", T.DoubleType()),
        T.StructField("VOLUME", T.LongType()),
    ]
)

# Provider rows as landed, one per line of a landed file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [T.StructField("SNAPSHOT_KEY", T.StringType())]
    + list(BAR_SCHEMA.fields)
    + [
        T.StructField("UPDATED_AT", T.TimestampNTZType()),
        T.StructField("VALID_FROM", T.TimestampNTZType()),
        T.StructField("VALID_TO", T.TimestampNTZType()),
        T.StructField("VERSION_ID", T.StringType()),
    ]
)
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()

WATCH_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("entry_text", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

# Landed rows after renaming to the bar schema, with their batch information.
LANDED_COLUMNS = ["batch_id", "line_no", "loaded_at", "run_date"] + BAR_COLUMNS
