"""Reading endpoint responses: vectors out of embedding bodies, text out of completions.

Bodies are parsed in the JVM into ``VARIANT`` values, so any JSON shape can be
inspected without a fixed schema and without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragspark.functions.vectors import all_finite

# Bare NaN / Infinity number tokens (not valid JSON) become null so the body
# still parses; a vector holding them is rejected either way.
NON_FINITE_TOKEN = r"(?<=[\[,:])(\s*)[-+]?(NaN|Infinity)(?=\s*[,\]\}])"
NUMERIC_ARRAY = r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))>$"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_object(value: Column) -> Column:
    return F.coalesce(_kind(value).startswith("OBJECT"), F.lit(False))


def _is_list(value: Column) -> Column:
    return F.coalesce(_kind(value).startswith("ARRAY"), F.lit(False))


def _get(value: Column, path: str, type_: str | None = None) -> Column:
    return F.try_variant_get(value, path, type_ or "variant")


def _nonempty_list(doc: Column, key: str) -> Column:
    items = _get(doc, f"$.{key}", "array<variant>")
    return _is_list(_get(doc, f"$.{key}")) & F.coalesce(F.size(items) > 0, F.lit(False))


def _nonempty(text: Column) -> Column:
    return F.coalesce(F.length(text) > 0, F.lit(False))


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(True))


def completion_outcome(body: Column, status: Column | None = None, lax: bool = False) -> Column:
    """``struct(text, error)`` for a completion response; exactly one is non-null.

    The first of ``predictions``, ``choices`` and ``outputs`` holding a
    non-empty list picks the branch; a failure inside it does not fall through.
    The strict rules reject empty texts from ``choices`` and ``outputs``; the
    lax rules accept them.
    """
    doc = F.try_parse_json(body)
    p0 = _get(doc, "$.predictions[0]")
    p0_kind = _kind(p0)
    p_text = _get(p0, "$.text")
    p_gen = _get(p0, "$.generated_text")
    predictions_text = (
        F.when(p0_kind == "STRING", _get(p0, "$", "string"))
        .when(p0_kind.startswith("OBJECT") & _present(p_text), _get(p0, "$.text", "string"))
        .when(p0_kind.startswith("OBJECT") & _present(p_gen), _get(p0, "$.generated_text", "string"))
    )
    c_text = _get(doc, "$.choices[0].text", "string")
    c_content = _get(doc, "$.choices[0].message.content", "string")
    o_text = _get(doc, "$.outputs[0].generated_text", "string")
    if lax:
        choices_text = F.when(_nonempty(c_text), c_text).when(c_content.isNotNull(), c_content).otherwise(
            F.coalesce(c_text, F.lit("")))
        outputs_text = F.coalesce(o_text, F.lit(""))
    else:
        choices_text = F.when(_nonempty(c_text), c_text).when(_nonempty(c_content), c_content)
        outputs_text = F.when(_nonempty(o_text), o_text)

    status_ok = F.lit(True) if status is None else F.coalesce(status.between(200, 299), F.lit(False))
    is_obj = _is_object(doc)
    branch = (F.when(_nonempty_list(doc, "predictions"), F.lit("predictions"))
              .when(_nonempty_list(doc, "choices"), F.lit("choices"))
              .when(_nonempty_list(doc, "outputs"), F.lit("outputs")))
    text = (F.when(branch == "predictions", predictions_text)
            .when(branch == "choices", choices_text)
            .when(branch == "outputs", outputs_text))
    text = F.when(status_ok & is_obj, text)
    error = (F.when(~status_ok, F.concat(F.lit("status "), F.coalesce(status.cast("string"), F.lit("null"))))
             .when(~is_obj, F.lit("body is not a JSON object"))
             .when(branch.isNull(), F.lit("no predictions, choices or outputs"))
             .when(text.isNull(), F.concat(F.lit("no text in "), branch)))
    return F.struct(text.alias("text"), error.alias("error"))


def parse_completions(calls: DataFrame, lax: bool = False) -> DataFrame:
    """One row per call: ``request_id``, ``sent_at``, ``text``, ``error``."""
    outcome = completion_outcome(F.col("body"), F.col("status"), lax)
    return calls.select("request_id", "sent_at", outcome.alias("_o")).select(
        "request_id", "sent_at", F.col("_o.text").alias("text"), F.col("_o.error").alias("error"))


def final_completions(attempts: DataFrame) -> DataFrame:
    """Resolve retried requests: the latest attempt with text, else the latest error.

    One aggregation keyed by request id; partial aggregation runs before the
    shuffle, so a request retried many times costs one row per task.
    """
    good = F.when(F.col("error").isNull(), F.struct("sent_at", "text"))
    bad = F.struct("sent_at", "error")
    agg = attempts.groupBy("request_id").agg(
        F.count("*").alias("attempts"), F.max(good).alias("_good"), F.max(bad).alias("_bad"))
    return agg.select(
        "request_id", "attempts",
        F.col("_good.text").alias("text"),
        F.when(F.col("_good").isNull(), F.coalesce(F.col("_bad.error"), F.lit("no successful attempt"))).alias("error"),
    )


def parse_embeddings(calls: DataFrame) -> DataFrame:
    """One row per input of each call: its vector, or an error.

    Errors, first that applies: ``bad body`` (does not parse), ``no vectors``
    (neither ``predictions`` nor ``embeddings`` is a list), ``missing vector``
    (fewer vectors than inputs), ``bad vector`` (not a non-empty list of finite
    numbers). Vector lengths are not checked here.
    """
    cleaned = F.regexp_replace(F.col("body"), NON_FINITE_TOKEN, "$1null")
    doc = F.try_parse_json(cleaned)
    is_obj = _is_object(doc)
    vectors = (F.when(is_obj & _is_list(_get(doc, "$.predictions")), _get(doc, "$.predictions", "array<variant>"))
               .when(is_obj & _is_list(_get(doc, "$.embeddings")), _get(doc, "$.embeddings", "array<variant>")))
    base = calls.select("request_id", "inputs", doc.isNull().alias("_bad_body"), vectors.alias("_vectors"))
    rows = base.select("request_id", "_bad_body", "_vectors",
                       F.posexplode("inputs").alias("position", "input"))
    vec = F.try_element_at(F.col("_vectors"), F.col("position") + 1)
    values = F.try_variant_get(vec, "$", "array<double>")
    shaped = F.coalesce(F.schema_of_variant(vec).rlike(NUMERIC_ARRAY), F.lit(False))
    good = shaped & F.coalesce(F.size(values) > 0, F.lit(False)) & F.coalesce(all_finite(values), F.lit(False))
    error = (F.when(F.col("_bad_body"), F.lit("bad body"))
             .when(F.col("_vectors").isNull(), F.lit("no vectors"))
             .when(F.col("position") >= F.size("_vectors"), F.lit("missing vector"))
             .when(~good, F.lit("bad vector")))
    return rows.select(
        "request_id", F.col("position").cast("int").alias("position"), "input",
        F.when(error.isNull(), values.cast("array<float>")).alias("embedding"),
        error.alias("error"),
    )


def split_failed_embeddings(parsed: DataFrame, dim: int = 32) -> DataFrame:
    """Mark each parsed input accepted or rejected with a reason."""
    from ragspark.functions.text import has_token

    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(~has_token(F.col("input")), F.lit("empty input"))
              .when(F.size("embedding") != dim, F.lit("wrong dimension")))
    return parsed.select("request_id", "position", "input", "embedding",
                         reason.isNull().alias("accepted"), reason.alias("reason"))
