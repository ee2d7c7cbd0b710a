"""Validation of language-model replies as native Spark expressions.

A reply is accepted when, after its code fences are stripped, it is exactly
one standard JSON value: an object whose keys ``sentiment``, ``category``,
``issue_summary`` and ``urgency`` (exact case) hold allowed label strings and
a summary string of at most 200 code points. Extra keys are ignored, nothing
is coerced, and for a duplicate key the last value counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.functions.binding import let
from voclens.functions.text import _col, strip_whitespace
from voclens.schema import CATEGORIES, LABEL_COLUMNS, MAX_SUMMARY_CHARS, SENTIMENTS, URGENCIES

LABEL_KEYS = LABEL_COLUMNS

# Appended after the reply inside a JSON array: a reply is one JSON value
# exactly when the array parses and holds two elements, the second being this.
_END_MARKER = "voclens.end-of-reply.5f0c2e"

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def let_last_key_win(spark: SparkSession) -> None:
    """Let JSON objects with repeated keys parse, the last value winning.

    The setting stays on for the session. Spark reads it anew whenever it copies
    or plans an expression, for instance in a self-join, so a DataFrame would
    change its answers if the setting were taken back.
    """
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def strip_fences(c) -> Column:
    """Trim whitespace, drop a leading ```json, then a leading ```, then a
    trailing ```, and trim again. Case-sensitive; text around a fence stays."""
    s = strip_whitespace(_col(c))
    s = _remove_prefix(s, "```json")
    s = _remove_prefix(s, "```")
    s = F.when(F.endswith(s, F.lit("```")), F.left(s, F.length(s) - F.lit(3))).otherwise(s)
    return strip_whitespace(s)


def _remove_prefix(s: Column, prefix: str) -> Column:
    return F.when(F.startswith(s, F.lit(prefix)), F.substr(s, F.lit(len(prefix) + 1))).otherwise(s)


def parse_strict(stripped) -> Column:
    """VARIANT of the text when it is exactly one JSON value, else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(stripped), F.lit(f',"{_END_MARKER}"]')))

    def whole_value(w: Column) -> Column:
        ends = (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARKER)) & F.try_variant_get(
            w, "$[2]", "variant"
        ).isNull()
        return F.when(ends, F.try_variant_get(w, "$[0]", "variant"))

    return let(wrapped, whole_value)


def json_type(v) -> Column:
    """Kind of a parsed JSON value: object, array, string, number, boolean, null."""
    t = F.schema_of_variant(_col(v))
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.isNotNull(), F.lit("number"))
    )


def kind_of_text(text) -> Column:
    """Kind of a text already known to be exactly one JSON value with no
    surrounding whitespace, read from its first character."""
    first = F.left(_col(text), F.lit(1))
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _string_field(v: Column, key: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    field = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def extract_labels(v, is_object: Column | None = None) -> Column:
    """STRUCT of the four labels when the parsed reply is a valid label object, else NULL.

    ``is_object`` may be given when cheaper to know than from the value's
    schema, e.g. from the first character of the text it was parsed from.
    The value is computed once however often it is used.
    """
    if is_object is None:
        return let(_col(v), lambda b: _labels_of(b, F.schema_of_variant(b).startswith("OBJECT")))
    return let(_col(v), lambda b: _labels_of(b, is_object))


def _labels_of(v: Column, is_object: Column) -> Column:
    fields = F.struct(*[_string_field(v, key).alias(key) for key in LABEL_KEYS])

    def check(f: Column) -> Column:
        ok = (
            is_object
            & f["sentiment"].isin(*SENTIMENTS)
            & f["category"].isin(*CATEGORIES)
            & f["urgency"].isin(*URGENCIES)
            & f["issue_summary"].isNotNull()
            & (F.length(f["issue_summary"]) <= MAX_SUMMARY_CHARS)
        )
        return F.when(F.coalesce(ok, F.lit(False)), f)

    return let(fields, check)


def reply_labels(reply) -> Column:
    """From raw reply text straight to the label STRUCT, or NULL when invalid.

    Call ``let_last_key_win`` first so repeated keys parse. Over
    a DataFrame prefer ``with_reply_labels``, which parses each reply once.
    """
    return extract_labels(parse_strict(strip_fences(reply)))


def with_reply_labels(df: DataFrame, reply: str = "reply", out: str = "l") -> DataFrame:
    """Add the label STRUCT of column ``reply`` as column ``out``.

    The stripped text and the parsed value are separate projections, so
    the JSON is parsed once per reply rather than once per use.
    """
    let_last_key_win(df.sparkSession)
    stripped = df.withColumn("_s", strip_fences(reply))
    staged = stripped.withColumn("_v", parse_strict("_s"))
    # A whole JSON value with no surrounding whitespace is an object exactly when it starts with '{'.
    is_object = F.startswith(F.col("_s"), F.lit("{"))
    return staged.withColumn(out, extract_labels("_v", is_object)).drop("_v", "_s")
