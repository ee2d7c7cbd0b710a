"""Label domains and table schemas of the feedback store."""

from pyspark.sql import types as T

# Allowed label values, as the labelling model is asked to return them.
SENTIMENTS = ("positive", "negative", "neutral", "mixed")
CATEGORIES = ("bug", "feature_request", "praise", "support_experience", "billing", "other")
URGENCIES = ("low", "medium", "high")

# Longest issue summary accepted from the model, in code points.
MAX_SUMMARY_CHARS = 200

# Attempts the labeller makes per text before flagging it for review.
MAX_ATTEMPTS = 3

FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("issue_summary", T.StringType()),
        T.StructField("urgency", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("processing_failed", T.IntegerType()),
    ]
)
FEEDBACK_COLUMNS = [f.name for f in FEEDBACK_SCHEMA.fields]

# Raw rows of landed export files: every field as text, plus file position.
INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
EXPORT_FIELDS = ("id", "source", "text", "created_at")

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("feedback_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LABEL_COLUMNS = ("sentiment", "category", "issue_summary", "urgency")
