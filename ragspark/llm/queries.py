"""Jobs over the tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.llm import toxicity
from ragspark.llm.decontamination import find_leaks
from ragspark.llm.exact_copies import exact_copies as group_exact_copies
from ragspark.llm.host_reputation import judge_pages
from ragspark.llm.mixing import mixed_words
from ragspark.llm.piece_codec import decode_pieces, encode_pieces
from ragspark.llm.repeated_passages import remove_repeats
from ragspark.llm.secret_scan import find_secrets, samples_from, train
from ragspark.llm.shingle_join import group_similar
from ragspark.llm.source_divergence import divergences
from ragspark.llm.surrogates import replace_entities
from ragspark.llm.tables import new_path
from ragspark.llm.token_files import read_token_files, write_token_files
from ragspark.sources.tables import read_table

END_ID = 2
TOXIC = 0.3  # score from which a text counts as toxic
PASSAGE = 35  # words
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2.0  # of sources; of all words; times a source's size
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# Common suffixes of two labels under which domains are registered.
LONG_SUFFIXES = tuple(f"{name}.{country}" for country, names in {
    "uk": "co org ac gov me ltd plc net sch nhs", "au": "com net org edu gov id asn", "nz": "co net org ac govt school geek", "za": "co org net ac gov web",
    "jp": "co ne or ac go ad ed gr lg", "kr": "co ne or ac go re pe", "in": "co net org ac gov edu res firm gen ind", "br": "com net org gov edu blog",
    "cn": "com net org gov edu ac", "tw": "com net org gov edu idv", "hk": "com net org gov edu idv", "sg": "com net org gov edu per",
    "my": "com net org gov edu", "id": "co or ac go web sch my", "th": "co or ac go in", "ph": "com net org gov edu", "vn": "com net org gov edu",
    "tr": "com net org gov edu bel web gen", "il": "co org ac gov net muni", "mx": "com net org gob edu", "ar": "com net org gob edu",
    "co": "com net org gov edu", "pe": "com net org gob edu", "es": "com org nom gob edu", "gr": "com net org gov edu", "pl": "com net org gov edu",
    "pt": "com org gov edu", "ua": "com net org gov edu", "ru": "com net org msk spb", "at": "co or ac gv", "hu": "co org", "fr": "com asso nom gouv",
    "ng": "com net org gov edu", "ke": "co or ac go", "eg": "com net org gov edu", "sa": "com net org gov edu", "pk": "com net org gov edu"}.items() for name in names.split())


def surrogate_texts(spark: SparkSession, folder: str, key: str = "ragspark") -> DataFrame:
    """Documents with personal data replaced by surrogates; keep ``key`` secret in production."""
    return replace_entities(read_table(spark, folder, "documents"), key)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by known forms and by character models trained on the documents."""
    docs = read_table(spark, folder, "documents")
    return find_secrets(docs, train(samples_from(docs)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document, and the shards they go to."""
    return mixed_words(read_table(spark, folder, "documents"), WEIGHTS, SHARE, MOST)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages allowed or blocked by url rules, else by their host's share of pages labelled as poor.

    A page's label is that of the document with its number.
    """
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return judge_pages(read_table(spark, folder, "pages"), labels, URL_RULES, long_suffixes=LONG_SUFFIXES)


def held_out() -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A classifier trained on the documents that aren't held out."""
    return toxicity.train(docs.where(~held_out()), labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be toxic, by a model of toxic examples and unlabelled text."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items that documents hold, whole or edited, with their place and alignment score."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents equal but for white space, and which one of each group stays."""
    return group_exact_copies(read_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    return remove_repeats(read_table(spark, folder, "documents"), PASSAGE).drop("text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets that are at least 90 % alike."""
    return group_similar(read_table(spark, folder, "documents"), 3, 90)


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Documents written as compressed token ids and read back: position, length and checksum of each.

    ``tokenizer`` defaults to the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = new_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path, with_ids=False)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the ten terms that mark each source."""
    return divergences(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids and back: the number of ids, and checksums of ids and decoded text.

    ``model`` defaults to the piece tokenizer in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
