"""Commit records to documents: text templates, string metadata and hygiene.

Three export shapes exist:

* fields (``commit_hash, author_name, author_email, date, subject, body, stats``)
  render as six labelled lines;
* blocks (``commit, author, date, message, changes, stats``) render as an
  indented block of labelled sections;
* messages (``commit_hash, author, date, message, files_changed``) use the
  message itself, with a placeholder sentence for blank messages.

Everything is a column expression, so rendering fuses into the scan's
whole-stage code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragspark.functions.text import is_blank, iso_instant, quoted_list, text_or_empty

# Labelled six-line text of a fields-shape commit.
FIELDS_TEMPLATE = "Commit: {commit_hash}\nAuthor: {author_name} <{author_email}>\nDate: {date}\nSubject: {subject}\nBody: {body}\nStats: {stats}"
# Placeholder text for a message-shape commit whose message is blank.
BLANK_MESSAGE_TEMPLATE = "Commit {commit_hash} by {author} with no message."
# Block-shape pieces; each is preceded by a newline and eight spaces.
BLOCK_PIECES = ["Commit: {commit}", "Author: {author}", "Date: {date}", "", "Message:", "{message}", "",
                "Changes:", "{changes}", "", "Stats:", "{stats}", ""]
BLOCK_INDENT = "\n        "
EMPTY_STATS = "{}"


def _fill(template: str, values: dict[str, Column]) -> Column:
    """``concat`` of the template's literal parts and the given columns."""
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(values[rest[start + 1:end]])
        rest = rest[end + 1:]
    return F.concat(*parts) if parts else F.lit("")


def fields_text() -> Column:
    """Six labelled lines; a null field prints as ''."""
    names = ["commit_hash", "author_name", "author_email", "date", "subject", "body", "stats"]
    return _fill(FIELDS_TEMPLATE, {n: text_or_empty(F.col(n)) for n in names})


def fields_metadata() -> Column:
    """``commit_hash, author_name, date, file_path``; null values stay null."""
    return F.create_map(
        F.lit("commit_hash"), F.col("commit_hash"),
        F.lit("author_name"), F.col("author_name"),
        F.lit("date"), F.col("date"),
        F.lit("file_path"), F.col("source_file"),
    )


def block_text(stats: Column | None = None) -> Column:
    """Indented block of labelled sections; null prints as '', stats as '{}'."""
    values = {n: text_or_empty(F.col(n)) for n in ["commit", "author", "date", "message", "changes"]}
    values["stats"] = F.coalesce(stats if stats is not None else F.col("stats"), F.lit(EMPTY_STATS))
    return _fill("".join(BLOCK_INDENT + p for p in BLOCK_PIECES), values)


def block_metadata() -> Column:
    """``commit_hash`` (= commit), ``author``, ``date`` and ``type``; nulls become ''."""
    return F.create_map(
        F.lit("commit_hash"), text_or_empty(F.col("commit")),
        F.lit("author"), text_or_empty(F.col("author")),
        F.lit("date"), text_or_empty(F.col("date")),
        F.lit("type"), F.lit("git_commit"),
    )


def blank_placeholder() -> Column:
    """The placeholder sentence; a null hash or author prints as 'N/A'."""
    return _fill(BLANK_MESSAGE_TEMPLATE, {
        "commit_hash": F.coalesce(F.col("commit_hash"), F.lit("N/A")),
        "author": F.coalesce(F.col("author"), F.lit("N/A")),
    })


def message_text() -> Column:
    """The message, or the placeholder when it is null or white space only."""
    return F.when(is_blank(F.col("message")), blank_placeholder()).otherwise(F.col("message"))


def message_metadata() -> Column:
    """All-string metadata: ``commit_hash, author, date, files_changed``."""
    return F.create_map(
        F.lit("commit_hash"), text_or_empty(F.col("commit_hash")),
        F.lit("author"), text_or_empty(F.col("author")),
        F.lit("date"), text_or_empty(F.col("date")),
        F.lit("files_changed"), quoted_list(F.col("files_changed")),
    )


def render_messages(commits: DataFrame) -> DataFrame:
    return commits.withColumn("text", message_text()).withColumn("metadata", message_metadata())


def has_hash(col: str = "commit_hash") -> Column:
    return F.coalesce(F.length(F.col(col)) > 0, F.lit(False))


def latest_per_hash(commits: DataFrame, hash_col: str = "commit_hash", order: list[str] | None = None,
                    count_versions: bool = False) -> DataFrame:
    """One row per non-empty hash: the greatest by ``order`` (default exported_at, message, source_file).

    Struct ordering ranks nulls lowest, as the tie rules need. Partial
    aggregation keeps one candidate per hash per task before the shuffle, so a
    hash exported many times costs little. With ``count_versions`` a
    ``versions`` column counts the distinct rows of the hash.
    """
    order = order or ["exported_at", "message", "source_file"]
    cols = commits.columns
    keyed = commits.filter(has_hash(hash_col))
    rank = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in cols]).alias("_row"))
    aggs = [F.max(rank).alias("_best")]
    if count_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("versions"))
    best = keyed.groupBy(hash_col).agg(*aggs)
    out = [F.col(f"_best._row.{c}").alias(c) for c in cols]
    if count_versions:
        out.append(F.col("versions").cast("long"))
    return best.select(*out)


def commit_problem() -> Column:
    """First reason a message-style row cannot be indexed or dated, or null."""
    return (F.when(~has_hash(), F.lit("missing hash"))
            .when(iso_instant(F.col("date")).isNull(), F.lit("bad date")))
