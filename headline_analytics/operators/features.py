"""Document features: the seeded split, term counts, TF-IDF, mean word vectors.

Everything is learned on the train rows of the split and applied to all
documents.  The long sparse forms (``doc_id, token, value``) are plain
explode / aggregate / join plans that scale with the corpus; the vector
forms that MLlib estimators need are built JVM-side with MLlib feature
transformers, and mean word vectors with NumPy for a block of documents at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, ElementwiseProduct, IDF, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headline_analytics.session import write_table

# A document is a test document when the first 8 hex digits of
# md5('<seed>:<doc_id>'), read as an unsigned 32-bit number, fall below
# TEST_FRACTION * 2^32.
TEST_FRACTION = 0.2

#: Documents, on average, that share one lookup of their words' vectors, and those that are added up at once.
BLOCK_DOCUMENTS = 10_000
DOCUMENTS_AT_ONCE = 500


def split_train_test(corpus: DataFrame, seed: int = 0, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` (train / test) by a seeded hash of ``doc_id``.

    The hash depends only on the seed and the id, never on partitioning or
    row order, so a rerun, a retried task or a larger cluster gives the same
    split.
    """
    key = F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return corpus.withColumn("split", F.when(bucket < F.lit(test_fraction * 2**32), "test").otherwise("train"))


def terms(cleaned: DataFrame) -> DataFrame:
    """Add ``terms``: the document's words of at least two characters, in order.

    Never null (an empty array for a document without words), because the
    optimizer may evaluate the MLlib vectorizer before an upstream filter.
    """
    empty = F.array().cast("array<string>")
    return cleaned.withColumn("terms", F.coalesce(F.filter("words", lambda w: F.length(w) >= 2), empty))


def vocabulary(split_terms: DataFrame) -> DataFrame:
    """``token, df``: every term of a train document with its train document frequency."""
    train = split_terms.where(F.col("split") == "train")
    return (
        train.select("doc_id", F.explode(F.array_distinct("terms")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def count_vectors(split_terms: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """``doc_id, token, tf`` for every document and vocabulary term in it.

    Counting is a (doc_id, token) aggregate; the semi join keeps only terms
    of the train vocabulary.
    """
    if vocab is None:
        vocab = vocabulary(split_terms)
    return term_counts(split_terms).join(vocab.select("token"), "token", "left_semi").select("doc_id", "token", "tf")


def term_counts(split_terms: DataFrame) -> DataFrame:
    """``doc_id, token, tf`` for every term of every document."""
    return split_terms.select("doc_id", F.explode("terms").alias("token")).groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("tf"))


def smoothed_idf(vocab: DataFrame, n_train_docs: int) -> DataFrame:
    """``token, idf`` with idf = ln((1 + N) / (1 + df)) + 1, N the number of train documents."""
    n = F.lit(float(n_train_docs))
    return vocab.select("token", (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def tfidf_vectors(split_terms: DataFrame) -> DataFrame:
    """``doc_id, token, weight``: tf * idf, L2-normalised per document."""
    vocab = vocabulary(split_terms)
    n_train = split_terms.where(F.col("split") == "train").count()
    # Terms outside the train vocabulary have no idf and drop out here.
    counts = term_counts(split_terms).join(smoothed_idf(vocab, n_train), "token")
    weighted = counts.withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, "doc_id").select("doc_id", "token", (F.col("w") / F.col("norm")).alias("weight"))


def _block_means(documents: pa.Table, vectors: pa.Table, dim: int, keep: tuple[str, ...]) -> pa.Table:
    """The means of a block's documents, given the vectors of all its words."""
    known = vectors["token"].unique()
    place = pc.index_in(vectors["token"], known).to_numpy()
    # The last row stands for unknown words.
    sums, times = np.zeros((len(known) + 1, dim)), np.bincount(place, minlength=len(known) + 1)
    np.add.at(sums, place, vectors["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim))
    means, counts = np.zeros((documents.num_rows, dim)), np.zeros(documents.num_rows, np.int64)
    for first in range(0, documents.num_rows, DOCUMENTS_AT_ONCE):
        words = documents["words"].slice(first, DOCUMENTS_AT_ONCE).combine_chunks()
        sizes = pc.fill_null(pc.list_value_length(words), 0).to_numpy()
        rows, starts = first + np.flatnonzero(sizes), (np.cumsum(sizes) - sizes)[sizes > 0]
        if len(rows):
            found = pc.fill_null(pc.index_in(words.flatten(), known), len(known)).to_numpy()
            means[rows], counts[rows] = np.add.reduceat(sums[found], starts), np.add.reduceat(times[found], starts)
    means /= np.maximum(counts, 1)[:, None]
    ends = pa.array(np.arange(len(means) + 1, dtype=np.int32) * dim)
    return documents.select(list(keep)).append_column("vector", pa.ListArray.from_arrays(ends, pa.array(means.ravel()))).append_column("n_known", pa.array(counts))


def vectors_of_blocks(words: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """``_block_using, token, vector``: each known word once for every ``_block`` of documents that has it."""
    used = words.select(F.col("_block").alias("_block_using"), F.explode("words").alias("token")).distinct()
    return used.join(word_vectors.where("vector IS NOT NULL").select("token", "vector"), "token").select("_block_using", "token", "vector")


def word_means(documents: DataFrame, word_vectors: DataFrame, dim: int, keep: tuple[str, ...] = ("doc_id", "label")) -> DataFrame:
    """``*keep, vector, n_known``: the mean vector of each document's known words, and their number.

    Documents are dealt into blocks.  The distinct words of a block are joined to the table of
    vectors, which may have any size, and their vectors are sent to the block once, however
    often its documents use them.  So words are shuffled, and hardly any vectors.
    """
    words = write_table(documents.select(*keep, "words"), "document-words")
    blocks = words.count() // BLOCK_DOCUMENTS + 1
    words = words.withColumn("_block", F.pmod(F.xxhash64("doc_id", "words"), F.lit(blocks)))
    used = vectors_of_blocks(words, word_vectors)
    schema = StructType([*documents.select(*keep).schema, *StructType.fromDDL("vector array<double>, n_known long")])
    return words.groupBy("_block").cogroup(used.groupBy("_block_using")).applyInArrow(lambda own, vectors: _block_means(own, vectors, dim, keep), schema)


def mean_document_vectors(
    cleaned: DataFrame, word_vectors: DataFrame, dim: int | None = None, keep: tuple[str, ...] = ("doc_id", "label")
) -> DataFrame:
    """``*keep, vector``: the mean of the known word vectors of each document.

    Unknown words are left out; a document with no known word gets zeros.
    """
    if dim is None:
        first = word_vectors.select(F.size("vector").alias("d")).first()
        dim = int(first["d"]) if first else 0
    return word_means(cleaned, word_vectors, dim, keep).drop("n_known")


# ---------------------------------------------------------------- vector forms for MLlib


def fit_count_vectorizer(split_terms: DataFrame, input_col: str = "terms", output_col: str = "features") -> CountVectorizerModel:
    """Learn the full train vocabulary (no size cap, every term kept).

    The vocabulary is held on the driver like the coefficient matrix of the
    models trained on it (3 x vocabulary), so it is bounded by the model
    itself rather than by the corpus size.
    """
    cv = CountVectorizer(inputCol=input_col, outputCol=output_col, vocabSize=2**31 - 1, minDF=1.0, minTF=1.0)
    return cv.fit(split_terms.where(F.col("split") == "train"))


def tfidf_stages(counted: DataFrame, counts_col: str = "counts", output_col: str = "features"):
    """Fit the smoothed IDF on train rows; return the transformers to apply to count vectors.

    MLlib's IDF gives ln((N + 1) / (df + 1)); adding 1 to every entry yields
    the smoothed idf, applied as an element-wise product, then L2
    normalisation.
    """
    idf_model = IDF(inputCol=counts_col, outputCol="_idf_unused").fit(counted.where(F.col("split") == "train"))
    smoothed = DenseVector([v + 1.0 for v in idf_model.idf.toArray()])
    scale = ElementwiseProduct(scalingVec=smoothed, inputCol=counts_col, outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output_col)
    return scale, norm
