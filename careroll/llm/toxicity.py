"""Toxicity classifier trained on confirmed toxic examples and unlabelled text.

Moderation provides toxic examples but no confirmed negatives. Non-negative positive-unlabelled
(nnPU) learning (Kiryo, Niu, du Plessis, Sugiyama) treats the corpus as a mixture with a known
fraction of toxic text, the class prior. The loss on clean text is estimated as the corpus loss
minus the toxic contribution, and is clamped at zero because a negative estimate means overfitting.

Features are hashed word prefixes (stems), so inflected forms share one weight. In scripts without
spaces, and in any token too long to be a single word, a word may start at every character.
Spark aggregates the features over the whole corpus and selects those overrepresented in the
examples. The corpus is partitioned into bags of bounded size, one task per bag trains a numpy
classifier against the examples, and the weights are averaged. Texts are deduplicated before
training; otherwise every word of a heavily duplicated text would look predictive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.llm.arrays import (
    hash_strings,
    to_list_array,
    run_start_mask,
    split_words,
    iter_text_slices,
)
from careroll.llm.rows import Repeats
from careroll.operators.skew import broadcast_if_small, join_lookup
from careroll.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

THRESHOLD = 0.7
MAX_EXAMPLES = 100_000
BAG_DOCUMENTS = 40_000

# Words are truncated to these prefix lengths. The number of hash bits bounds the model size.
STEM_LENGTHS = (4, 5, 6, 7, 9)
FEATURE_BITS = 22

# Length normalisation: a feature is count / (count + k), where k = 1 + word count / USUAL_GAP.
USUAL_GAP = 200

# Longer texts get their maximum passage score, so clean text cannot dilute a toxic passage.
PASSAGE_WORDS = 1000

# A stem is selected if its lift in the examples over clean text is at least MIN_LIFT and its
# log-likelihood ratio (LLR) exceeds MIN_EVIDENCE or half the highest LLR, whichever is lower.
MIN_LIFT = 2.0
MIN_EVIDENCE = 4.0

# The intercept: the log-odds of a text with no selected stems. It is fixed because a learnt
# intercept would compensate for an overestimated prior by raising the score of every clean text.
BASE_MARGIN = -5.0

TRAINING_STEPS = 300
MOMENTUM = 0.9
L2_PENALTY = 0.005

# Split on ASCII separators first, so the regexes only run on distinct tokens.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
SEPARATORS = r"[\p{Z}\p{P}\p{Cc}\x{200B}\x{FEFF}]+"

# Each emoji or other symbol is a separate word.
SYMBOL = r"\p{S}"

# These scripts have no spaces between words, and many of their words are shorter than any stem.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
UNSPACED_LENGTHS = (1, 2, 3)

# Tokens with more characters than this are treated as several concatenated words.
LONGEST_WORD = 2 * max(STEM_LENGTHS)


class SparseFeatures(NamedTuple):
    """Sparse matrix in COO format, sorted by row, with one row for each of ``count`` texts."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def _expand_vocabulary_entries(
    text_ids: np.ndarray, token_ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text and token ids after expanding vocabulary entry ``i`` to ``sizes[i]`` entries."""
    counts = sizes[token_ids]
    offsets = np.repeat(np.cumsum(sizes)[token_ids] - np.cumsum(counts), counts)
    return np.repeat(text_ids, counts), offsets + np.arange(len(offsets))


def _tokenize_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Apply ``split_words`` on all separators, using a sliding window for unsegmented text."""
    spaced = pc.replace_substring_regex(runs, SEPARATORS, " ")
    run_ids, token_ids, tokens = split_words(
        pc.replace_substring_regex(spaced, SYMBOL, r" \0 ")
    )
    lengths = pc.utf8_length(tokens).to_numpy()
    window_size = max(STEM_LENGTHS)
    is_unspaced = pc.match_substring_regex(tokens, UNSPACED).to_numpy(
        zero_copy_only=False
    )
    sizes = np.where(is_unspaced | (lengths > LONGEST_WORD), lengths, 1)
    words = (
        token[start : start + window_size]
        for token, size in zip(tokens.to_pylist(), sizes.tolist())
        for start in range(size)
    )
    return *_expand_vocabulary_entries(run_ids, token_ids, sizes), pa.array(
        words, pa.string()
    )


class Words(NamedTuple):
    """A batch of ``count`` tokenized texts.

    For each word, ``owners`` holds its text index and ``numbers`` its index in ``vocabulary``.
    """

    owners: np.ndarray
    numbers: np.ndarray
    vocabulary: pa.Array
    count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase words."""
        encoded = texts.cast(pa.binary()).to_pylist()
        spaced = pa.array([text.translate(WORD_BYTES) for text in encoded], pa.binary())
        text_ids, token_ids, vocabulary = split_words(spaced.view(pa.string()))
        tokens = cls(text_ids, token_ids, pc.utf8_lower(vocabulary), len(texts))
        is_long = pc.greater(pc.binary_length(vocabulary), LONGEST_WORD)
        return tokens._split_further(
            pc.or_(is_long, pc.invert(pc.string_is_ascii(vocabulary)))
        )

    def _split_further(self, mask: pa.Array) -> "Words":
        """Replace the vocabulary entries selected by ``mask`` with the words they contain."""
        parent_ids, subtoken_ids, subtokens = _tokenize_runs(
            self.vocabulary.filter(mask)
        )
        mask = mask.to_numpy(zero_copy_only=False)
        sizes = np.ones(len(mask), int)
        sizes[mask] = np.bincount(parent_ids, minlength=mask.sum())
        token_ids = np.repeat(np.arange(len(mask)), sizes)
        token_ids[mask[token_ids]] = len(mask) + subtoken_ids
        text_ids, positions = _expand_vocabulary_entries(
            self.owners, self.numbers, sizes
        )
        vocabulary = pa.concat_arrays([self.vocabulary, subtokens])
        return self._replace(
            owners=text_ids, numbers=token_ids[positions], vocabulary=vocabulary
        )

    def unspaced(self) -> "Words":
        """Return only the words that start in a script written without spaces."""
        matches = pc.match_substring_regex(self.vocabulary, f"^{UNSPACED}")
        vocabulary_mask = matches.to_numpy(zero_copy_only=False)
        word_mask = vocabulary_mask[self.numbers]
        token_ids = (np.cumsum(vocabulary_mask) - 1)[self.numbers[word_mask]]
        return Words(
            self.owners[word_mask],
            token_ids,
            self.vocabulary.filter(matches),
            self.count,
        )

    def in_passages(self) -> tuple["Words", np.ndarray]:
        """Split each text into equal passages; return them and each text's first passage index."""
        lengths = np.bincount(self.owners, minlength=self.count)
        num_passages = lengths // PASSAGE_WORDS + 1
        offsets = np.cumsum(num_passages) - num_passages
        positions = (
            np.arange(len(self.owners)) - (np.cumsum(lengths) - lengths)[self.owners]
        )
        ids = (
            offsets[self.owners]
            + positions * num_passages[self.owners] // lengths[self.owners]
        )
        return self._replace(owners=ids, count=num_passages.sum()), offsets


def stem_features(
    words: Words, column_lookup: np.ndarray | None = None
) -> SparseFeatures:
    """Compute each stem's length-normalised term frequency in each text, from 0 to 1.

    Column indices are the stem hashes. If ``column_lookup`` is given, hashes are mapped through it
    and stems that map to a negative index are dropped.
    """
    sources = dict.fromkeys(STEM_LENGTHS, words) | dict.fromkeys(
        UNSPACED_LENGTHS, words.unspaced()
    )
    cell_keys = []
    for length, (text_ids, token_ids, vocabulary, _) in sources.items():
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        hashes = ((hash_strings(stems.dictionary) + length) % 2**FEATURE_BITS).astype(
            np.int32
        )
        columns = (hashes if column_lookup is None else column_lookup[hashes])[
            stems.indices
        ][token_ids]
        cell_keys.append(text_ids[columns >= 0] << FEATURE_BITS | columns[columns >= 0])
    cell_keys = np.sort(np.concatenate(cell_keys))
    starts = np.flatnonzero(run_start_mask(cell_keys))
    rows, columns = np.divmod(cell_keys[starts], 2**FEATURE_BITS)
    counts = np.diff(starts, append=len(cell_keys))
    length_norms = 1 + np.bincount(words.owners, minlength=words.count) / USUAL_GAP
    return SparseFeatures(
        rows, columns, counts / (counts + length_norms[rows]), words.count
    )


def _build_column_lookup(stems: np.ndarray) -> np.ndarray:
    column_lookup = np.full(2**FEATURE_BITS, -1, np.int32)
    column_lookup[stems] = np.arange(len(stems))
    return column_lookup


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def non_negative_risk(
    margins: np.ndarray, is_example: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the nnPU risk under logistic loss and its gradient with respect to the margins."""
    toxic_weights = prior * is_example / is_example.sum()
    clean_weights = ~is_example / max((~is_example).sum(), 1) - toxic_weights
    toxic_risk = toxic_weights @ np.logaddexp(0, -margins)
    clean_risk = clean_weights @ np.logaddexp(0, margins)
    grad = (clean_risk > 0) * clean_weights * _sigmoid(
        margins
    ) - toxic_weights * _sigmoid(-margins)
    return toxic_risk + max(clean_risk, 0), grad


def fit_bag(
    features: SparseFeatures, is_example: np.ndarray, prior: float, llr: np.ndarray
) -> np.ndarray:
    """Fit non-negative weights by normalised gradient descent with a decaying step size.

    The L2 penalty is stronger for stems with a lower log-likelihood ratio (``llr``).
    """
    scale = np.sqrt(llr / llr.max())
    penalty = L2_PENALTY * prior / is_example.sum()
    params = np.zeros(len(scale))
    velocity = np.zeros(len(scale))
    second_moment = 0.0
    for step in range(1, TRAINING_STEPS + 1):
        _, margin_grad = non_negative_risk(
            features.times(params * scale) + BASE_MARGIN, is_example, prior
        )
        grad_terms = features.values * margin_grad[features.rows]
        grad = (
            np.bincount(features.columns, grad_terms, len(scale)) * scale
            + penalty * params
        )
        velocity = MOMENTUM * velocity + (1 - MOMENTUM) * grad
        second_moment = MOMENTUM * second_moment + (1 - MOMENTUM) * np.max(grad**2)
        lr = (1 - step / TRAINING_STEPS) / math.sqrt(
            second_moment / (1 - MOMENTUM**step) or 1
        )
        params = np.maximum(params - lr * velocity, 0)
    return params * scale


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes and weights of the stems that predict toxicity."""

    stems: np.ndarray
    weights: np.ndarray


def _sum_feature_moments(
    texts: DataFrame, stems: np.ndarray | None = None
) -> np.ndarray:
    """Return each feature's sum and sum of squares over all texts, limited to any ``stems``."""
    feature_count = 2 ** FEATURE_BITS if stems is None else len(stems)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_lookup = None if stems is None else _build_column_lookup(stems)
        total, squares = np.zeros((2, feature_count))
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                _, columns, values, _ = stem_features(
                    Words.of(text_slice), column_lookup
                )
                np.add.at(total, columns, values)
                np.add.at(squares, columns, values**2)
        seen = np.flatnonzero(total)
        yield pa.record_batch(
            {"column": seen, "total": total[seen], "squares": squares[seen]}
        )

    partial_sums = texts.select("text").mapInArrow(
        sum_partition, "column long, total double, squares double"
    )
    columns, *totals = (
        partial_sums.groupBy("column").sum("total", "squares").toArrow().columns
    )
    sums = np.zeros((2, feature_count))
    sums[:, columns.to_numpy()] = [total.to_numpy() for total in totals]
    return sums


def _select_stems(
    examples: DataFrame, corpus: DataFrame, size_ratio: float, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stems overrepresented in the examples and their log-likelihood ratios."""
    sums = _sum_feature_moments(examples)
    # Require at least two examples per stem: only then can the squared sum exceed the sum of squares.
    stems = np.flatnonzero(sums[0] ** 2 > sums[1])
    observed = sums[0, stems]
    expected, variance = size_ratio * np.maximum(
        _sum_feature_moments(corpus, stems), sums[:, stems]
    )
    llr = (
        (observed * np.log(observed / expected) - observed + expected)
        * expected
        / variance
    )
    llr = llr.round(6) * (expected <= observed * (prior + (1 - prior) / MIN_LIFT))
    is_selected = llr > min(MIN_EVIDENCE, llr.max(initial=0) / 2)
    return stems[is_selected], llr[is_selected]


def _featurize(texts: DataFrame, stems: np.ndarray, group_count: int) -> DataFrame:
    """Return each text's feature ``columns`` and ``values``, hash (``place``) and ``group``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_lookup = _build_column_lookup(stems)
        for batch in batches:
            hashes = batch["place"]
            for text_slice in iter_text_slices(batch["text"]):
                rows, columns, values, count = stem_features(
                    Words.of(text_slice), column_lookup
                )
                lengths = np.bincount(rows, minlength=count)
                arrays = [
                    to_list_array(entries, lengths) for entries in (columns, values)
                ]
                yield pa.record_batch(
                    [hashes[:count], *arrays], ["place", "columns", "values"]
                )
                hashes = hashes[count:]

    return (
        texts.select(F.xxhash64("text").alias("place"), "text")
        .mapInArrow(
            extract_features, "place long, columns array<long>, values array<double>"
        )
        .withColumn("group", F.pmod("place", F.lit(group_count)))
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _deduplicate_texts(df: DataFrame, repeats: Repeats) -> DataFrame:
    """Return each distinct ``text`` with its ``text_hash``."""
    texts = df.select("text", _text_hash())
    return repeats.apply(texts, lambda duplicates: materialize(duplicates.distinct()))


def _vote_text_labels(doc_hashes: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign ``toxic`` to each labelled ``text_hash`` by majority vote of its documents."""
    doc_labels, label_count = materialize_and_count(
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    votes = join_lookup(doc_hashes, doc_labels, ["doc_id"], label_count)
    return votes.groupBy("text_hash").agg(
        (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    )


def _train(
    examples: DataFrame, corpus: DataFrame, prior: float, bag_documents: int
) -> ToxicityModel:
    examples, example_count = materialize_and_count(examples.select("text"))
    corpus_count = corpus.count()
    stems = np.zeros(0, int)
    if example_count and corpus_count:
        stems, llr = _select_stems(
            examples, corpus, example_count / corpus_count, prior
        )
    if not len(stems):
        return ToxicityModel(stems, np.zeros(0))

    def fit(bag: pa.Table) -> pa.Table:
        bag = bag.sort_by("place")
        columns, values = (bag[name].combine_chunks() for name in ("columns", "values"))
        coo_arrays = (
            pc.list_parent_indices(columns),
            columns.flatten(),
            values.flatten(),
        )
        features = SparseFeatures(*(array.to_numpy() for array in coo_arrays), len(bag))
        is_example = bag["is_example"].to_numpy()
        weights = fit_bag(features, is_example, prior, llr) if is_example.any() else []
        return pa.table(
            {"column": np.arange(len(weights)), "weight": np.array(weights)}
        )

    # Each bag gets a disjoint partition of the corpus and one example group, assigned round-robin.
    example_groups = math.ceil(example_count / bag_documents)
    bag_count = max(math.ceil(corpus_count / bag_documents), example_groups)
    bag_ids = F.explode(
        F.sequence("group", F.lit(bag_count - 1), F.lit(example_groups))
    )
    example_features = _featurize(examples, stems, example_groups).withColumn(
        "group", bag_ids
    )
    avg_weights = (
        _featurize(corpus, stems, bag_count)
        .withColumn("is_example", F.lit(False))
        .unionByName(example_features.withColumn("is_example", F.lit(True)))
        .withColumn("group", F.col("group").cast("int"))
        .repartitionById(bag_count, "group")
        .groupBy("group")
        .applyInArrow(fit, "column long, weight double")
        .groupBy("column")
        .agg(F.round(F.avg("weight"), 6).alias("weight"))
    )
    return ToxicityModel(
        stems, avg_weights.toArrow().sort_by("column")["weight"].to_numpy()
    )


def train_toxicity(
    examples: DataFrame,
    corpus: DataFrame,
    prior: float,
    bag_documents: int = BAG_DOCUMENTS,
) -> ToxicityModel:
    """Train on the ``text`` of toxic examples and of a corpus whose toxic fraction is ``prior``.

    The corpus may include the examples. Duplicate texts count once, including in the prior. If
    either input is empty or no stem is selected, the model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must be from 0 to 1, not {prior}")
    examples, corpus = (
        _deduplicate_texts(df, Repeats.of(df.select(_text_hash()), "text_hash"))
        for df in (examples, corpus)
    )
    return _train(examples, corpus, prior, bag_documents)


def train_from_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train like ``train_toxicity``, using labels for a random sample of the documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). The prior is the toxic fraction of the
    labelled texts. Up to ``max_examples`` toxic texts are sampled by hash as examples, and all
    texts form the unlabelled corpus: none is assumed to be clean.

    Null labels and null or unknown ids are skipped. An id is toxic if any of its labels is, and a
    text is toxic if at least half of its labelled documents are.
    """
    doc_hashes = materialize(documents.select("doc_id", _text_hash()))
    texts = _deduplicate_texts(documents, Repeats.of(doc_hashes, "text_hash"))
    text_labels, metrics = materialize_with_metrics(
        _vote_text_labels(doc_hashes, labels), prior=F.zeroifnull(F.avg("toxic"))
    )
    toxic_sample = (
        text_labels.filter("toxic = 1").orderBy("text_hash").limit(max_examples)
    )
    examples = texts.join(
        broadcast_if_small(toxic_sample, max_examples), "text_hash", "semi"
    )
    return _train(examples, texts, metrics["prior"], BAG_DOCUMENTS)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    Long texts get their maximum passage score. Null or empty texts get the lowest score, and
    identical texts get identical scores. Other columns pass through; empty input gives no rows.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        column_lookup = _build_column_lookup(model.stems)
        max_sums = []
        for text_slice in iter_text_slices(texts):
            passages, offsets = Words.of(text_slice).in_passages()
            sums = stem_features(passages, column_lookup).times(model.weights)
            max_sums.append(np.maximum.reduceat(sums, offsets))
        return pa.array(_sigmoid(np.concatenate(max_sums) + BASE_MARGIN))

    scored = documents.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(wrapped, model, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )
