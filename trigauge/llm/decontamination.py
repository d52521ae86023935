"""Detect benchmark contamination: documents that quote or paraphrase benchmark items.

Documents and items are split into passages and embedded in a shared latent semantic space. A
document passage with high cosine similarity to an item passage is a candidate. Its surrounding
words are then compared with the item's by longest common subsequence (LCS), and a fuzzy match
counts only if the document also contains the item's answer. Verbatim quotes bypass candidate
generation: every document n-gram is looked up in an index of item n-grams.

The space is fitted once regardless of the number of items, and each passage is projected lazily,
at most once. Item vectors are searched with :mod:`trigauge.llm.cosine_index`.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trigauge.llm.cosine_index import (
    CosineIndex,
    CosineScan,
    Postings,
    index_top_anchors,
)
from trigauge.llm.documents import KEY_TYPE, document_key, to_keyed_rows, text_or_empty
from trigauge.llm.passages import (
    PASSAGE_WORDS,
    STRIDE,
    LazyDirections,
    LatentSpace,
    Passages,
    encode_terms,
    compute_term_weights,
)
from trigauge.llm.tasks import decode_texts, text_slices
from trigauge.llm.words import Words, span_hashes
from trigauge.plans.scratch import materialize, scratch_scope
from trigauge.plans.tasks import Batches, map_batches

logger = logging.getLogger(__name__)

_CLOSING_WORDS = 8
# Maximum span of a leaked passage or answer, as a multiple of its original length.
_SPREAD = 3
_CANDIDATES_PER_BATCH = 1 << 10
_SLOTS_PER_REGION = 1 << 10
# Avoid small tasks when fitting: each emits a full matrix regardless of its passage count.
_MIN_PASSAGES_PER_TASK = 20_000
_MAX_PASSAGES_PER_TASK = 2_000_000
_LEAKED_PASSAGE_SCHEMA = (
    f"doc {KEY_TYPE}, item_id long, start long, end long, "
    "cosine double, in_order double, answer boolean"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for leak detection. Word *overlap* is an IDF-weighted fraction.

    Attributes:
        min_cosine: minimum latent-space similarity for two passages to be compared. An item
            shorter than a passage is diluted by the surrounding words, so its threshold is scaled
            by the square root of the fraction of the passage it fills.
        copy_from: minimum fraction of an item passage that must match in order to count as a copy.
        paraphrase_from: minimum in-order fraction for a paraphrase, which also requires the answer.
            Also the minimum word overlap for a leaked passage and for an answer.
        min_words: minimum number of in-order words, as fewer could match by chance. A shorter item
            is searched for together with its answer, and :func:`find_unsearchable_items` lists
            those that are still too short.
        rank: number of dimensions of the latent space, which is fitted on all passages and items.
        anchors: number of word pairs under which each item passage is indexed. None selects exact
            search, which computes every cosine at a cost of corpus size times benchmark size.
        block_bytes: approximate size of the benchmark block broadcast at a time. Its index is about
            fifteen times as large, and each block takes one pass over the corpus. All blocks share
            one latent space, so this does not affect the result.
        quote_words: number of consecutive item words (at least ``min_words``) that always counts
            as a leak, regardless of position, cosine or answer. A shorter item counts when it is
            quoted in full.
    """

    min_cosine: float = 0.2
    copy_from: float = 0.8
    paraphrase_from: float = 0.5
    min_words: int = 5
    rank: int = 128
    anchors: int | None = 32
    block_bytes: int = 8 << 20
    quote_words: int = 13

    def __post_init__(self) -> None:
        if self.block_bytes < 1 or (self.anchors is not None and self.anchors < 1):
            raise ValueError("block_bytes and anchors must be at least 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, how: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``leaks`` for every input row.

    ``benchmark`` has an integer ``item_id``, a ``text``, and an optional ``answer`` that defaults
    to the item's last words. A leak is a struct of ``item_id``, the ``start`` and exclusive ``end``
    of the match in code points, the best passage's ``cosine`` and ``in_order`` fraction, and
    whether the document contains the ``answer``. Answer words count anywhere in the document if
    they are close together, and may be further apart if they follow the match.

    Case and punctuation are ignored. Empty texts and items match nothing, items that share an id
    are reported as one, and duplicate rows get the same result.
    """
    keys = docs.select(document_key().alias("doc"))
    joined = keys.join(_find_leaks_by_doc(docs, benchmark, how), "doc", "left")
    contaminated = col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "doc.doc_id", contaminated, coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, how: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags and return the rest unchanged."""
    return (
        to_keyed_rows(docs)
        .join(_find_leaks_by_doc(docs, benchmark, how), "doc", "left_anti")
        .select("row.*")
    )


def find_unsearchable_items(
    benchmark: DataFrame, how: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``item_id, text`` for items that have too few words even with their answers."""
    return _items(benchmark, how).filter(_is_too_short(col("text"), how)).drop("answer")


def fit_latent_space(
    texts: DataFrame, items: DataFrame, how: SearchConfig = SearchConfig()
) -> LatentSpace:
    """Fit a shared latent space on a ``doc, text`` corpus and the ``text`` of all ``items``."""
    passage_count = greatest(ceil(_word_count(col("text")) / STRIDE) - 1, lit(1))
    num_item_passages = items.agg(F.sum(passage_count)).first()[0] or 1
    cores = texts.sparkSession.sparkContext.defaultParallelism

    def get_num_tasks(count: float) -> int:
        parallelism = min(cores, round(count / _MIN_PASSAGES_PER_TASK))
        return max(1, parallelism, math.ceil(count / _MAX_PASSAGES_PER_TASK))

    with scratch_scope(texts.sparkSession):
        terms = materialize(encode_terms(texts))
        weights, total = compute_term_weights(terms)
        corpus = terms.withColumn("weight", lit(1.0))
        # Upweight the items to match the corpus, or the space would miss their rarer words.
        item_terms = encode_terms(items).withColumn(
            "weight", lit(max(1.0, total / num_item_passages))
        )
        rows = corpus.coalesce(get_num_tasks(total)).unionByName(
            item_terms.repartition(get_num_tasks(num_item_passages))
        )
        return LatentSpace.fit(rows, weights, how.rank)


class Match(NamedTuple):
    """A match of words ``first`` to ``last`` with an item. If ``copied``, no answer is required."""

    text: int
    item: int
    first: int
    last: int
    cosine: float
    in_order: float
    copied: bool


class ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self,
        ids: Sequence[int | None],
        texts: Sequence[str],
        answers: Sequence[str],
        space: LatentSpace,
        how: SearchConfig,
    ):
        self._ids = list(ids)
        self._space = space
        self._how = how
        passages = Passages(texts)
        self._firsts = passages.words.firsts
        self._words = passages.words.hashes
        self._lengths = np.diff(self._firsts)
        self._weights = np.abs(space.weights[passages.terms])
        answer_passages = Passages(answers)
        self._answer_firsts = answer_passages.words.firsts
        self._answer_words = answer_passages.words.hashes
        self._answer_weights = np.abs(space.weights[answer_passages.terms])

        searchable = self._lengths[passages.owners] >= how.min_words
        self._items = passages.owners[searchable]
        self._directions = space.directions(passages)[searchable]
        self._starts = starts = passages.starts[searchable]
        fill_ratios = np.minimum(self._lengths[self._items] / PASSAGE_WORDS, 1)
        thresholds = (how.min_cosine * np.sqrt(fill_ratios)).astype(np.float32)
        if how.anchors is None:
            self.vectors = CosineScan(self._directions, thresholds)
        else:
            ends = passages.ends[searchable]
            anchors = index_top_anchors(
                self._words, self._weights, starts, ends, how.anchors
            )
            self.vectors = CosineIndex(self._directions, thresholds, anchors)

        self._quote_words = max(how.quote_words, how.min_words)
        positions, ngrams = _runs(passages.words, self._quote_words)
        passage_ids = np.searchsorted(starts, positions, "right") - 1
        distinct = np.unique(
            ngrams + self._items[passage_ids].astype(np.uint64), return_index=True
        )[1]
        self._runs = Postings(ngrams[distinct], passage_ids[distinct])

        short_ids = np.flatnonzero(
            self._lengths[self._items] < min(self._quote_words, PASSAGE_WORDS)
        )
        prefixes = span_hashes(
            self._words, starts[short_ids], starts[short_ids] + how.min_words
        )
        self._openings = Postings(prefixes, short_ids)

    def leaks(self, passages: Passages) -> Iterator[tuple]:
        """Yield ``text index, item_id, start, end, cosine, in_order, answer`` for each leak."""
        words = passages.words
        contains_answer = cache(partial(self._states_answer, words))
        for text, item, first, last, cosine, in_order, copied in self.matches(passages):
            search_end = min(
                last + self._lengths[item] + PASSAGE_WORDS, words.firsts[text + 1]
            )
            has_answer = self._has_answer(
                item, words.hashes[first:search_end]
            ) or contains_answer(text, item)
            if has_answer or copied:
                start, end = (
                    np.array([words.starts[first], words.ends[last]])
                    - words.origins[text]
                )
                yield text, self._ids[item], start, end, cosine, in_order, has_answer

    def matches(self, passages: Passages) -> Iterator[Match]:
        """Yield the quotes, copies and paraphrases of items found in ``passages``."""
        directions = LazyDirections(self._space, passages)
        yield from self.quotes(passages, directions)
        if len(self._openings):
            yield from self.whole_items(passages, directions)
        for doc_passages, item_passages, cosines in self.vectors.similar(
            passages, directions
        ):
            for start in range(0, len(doc_passages), _CANDIDATES_PER_BATCH):
                batch = slice(start, start + _CANDIDATES_PER_BATCH)
                yield from self.confirm(
                    passages, doc_passages[batch], item_passages[batch], cosines[batch]
                )

    def quotes(self, passages: Passages, directions: LazyDirections) -> Iterator[Match]:
        """Yield every verbatim quote, with the cosine of the two passages in which it starts."""
        quote_starts = {}
        for position, item_passages in _lookup_ngrams(
            passages.words, self._quote_words, self._runs
        ):
            for item_passage in item_passages:
                item = self._items[item_passage]
                quote_starts[item, position] = quote_starts.pop(
                    (item, position - 1), (item_passage, position)
                )
        for (item, position), (item_passage, first) in quote_starts.items():
            doc_passage = np.searchsorted(passages.starts, first, "right") - 1
            cosine = float(directions[doc_passage] @ self._directions[item_passage])
            end = position + self._quote_words
            in_order = min((end - first) / min(self._lengths[item], PASSAGE_WORDS), 1.0)
            yield Match(
                passages.owners[doc_passage],
                item,
                first,
                end - 1,
                cosine,
                in_order,
                True,
            )

    def whole_items(
        self, passages: Passages, directions: LazyDirections
    ) -> Iterator[Match]:
        """Yield every verbatim copy of an item shorter than the minimum quote length."""
        words = passages.words
        for first, item_passages in _lookup_ngrams(
            words, self._how.min_words, self._openings
        ):
            doc_passage = np.searchsorted(passages.starts, first, "right") - 1
            suffix = words.hashes[
                first : words.firsts[passages.owners[doc_passage] + 1]
            ]
            for item_passage in item_passages:
                item_words = self._words[
                    self._starts[item_passage] : self._firsts[
                        self._items[item_passage] + 1
                    ]
                ]
                if np.array_equal(suffix[: len(item_words)], item_words):
                    cosine = float(
                        directions[doc_passage] @ self._directions[item_passage]
                    )
                    text = passages.owners[doc_passage]
                    last = first + len(item_words) - 1
                    yield Match(
                        text, self._items[item_passage], first, last, cosine, 1.0, True
                    )

    def confirm(
        self,
        passages: Passages,
        doc_passages: np.ndarray,
        item_passages: np.ndarray,
        cosines: np.ndarray,
    ) -> Iterator[Match]:
        """Yield the candidates verified by LCS, using one passage of context on each side."""
        words = passages.words
        how = self._how
        text_indices = passages.owners[doc_passages]
        positions = passages.starts[doc_passages, None] + np.arange(
            -PASSAGE_WORDS, 2 * PASSAGE_WORDS
        )
        in_text = (positions >= words.firsts[text_indices, None]) & (
            positions < words.firsts[text_indices + 1, None]
        )
        region = np.where(in_text, words.hashes.take(positions, mode="clip"), 0)
        items = self._items[item_passages, None]
        columns = self._starts[item_passages, None] + np.arange(
            -STRIDE, PASSAGE_WORDS + STRIDE
        )
        in_item = (columns >= self._firsts[items]) & (columns < self._firsts[items + 1])
        item_words = self._words.take(columns, mode="clip")
        item_weights = self._weights.take(columns, mode="clip") * in_item
        passes_prefilter = self._weigh_enough(
            item_weights, _approx_isin(item_words, region)
        )
        rows = np.flatnonzero(
            (passes_prefilter & _comparable_passage_starts(in_item)).any(axis=1)
        )
        equal = (region[rows, :, None] == item_words[rows, None]) & in_item[rows, None]
        for row, offset in self._alignments(equal, item_weights[rows], in_item[rows]):
            candidate = rows[row]
            item_window = slice(offset, offset + PASSAGE_WORDS)
            match_matrix = equal[row, :, item_window]
            weights = item_weights[candidate, item_window]
            length = in_item[candidate, item_window].sum()
            # Scale the window so that short passages need the same match density as long ones.
            doc_window = _max_weight_window(
                (match_matrix * weights).max(axis=1), _SPREAD * length
            )
            lcs_length, first, last = longest_common_subsequence(
                match_matrix[doc_window]
            )
            in_order = lcs_length / length
            if lcs_length < how.min_words or in_order < how.paraphrase_from:
                continue
            item = self._items[item_passages[candidate]]
            copied = in_order >= how.copy_from
            first, last = positions[candidate, doc_window][[first, last]]
            yield Match(
                text_indices[candidate],
                item,
                first,
                last,
                float(cosines[candidate]),
                in_order,
                copied,
            )

    def _alignments(
        self, equal: np.ndarray, weights: np.ndarray, in_item: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(candidate index, start column)`` for windows with enough word overlap.

        Tries the item passage's own start, plus the start within one stride on either side that
        gives the longest LCS, if that is an improvement.
        """
        eligible = self._weigh_enough(weights, equal.any(axis=1))
        yield from (
            (candidate, STRIDE) for candidate in np.flatnonzero(eligible[:, STRIDE])
        )
        eligible &= _sliding_sums(in_item) == PASSAGE_WORDS
        if len(shiftable := np.flatnonzero(eligible.any(axis=1))):
            lcs_lengths = _sliding_lcs_lengths(equal[shiftable]) * eligible[shiftable]
            improved = lcs_lengths.max(axis=1) > lcs_lengths[:, STRIDE]
            yield from zip(
                shiftable[improved], lcs_lengths.argmax(axis=1)[improved], strict=True
            )

    def _weigh_enough(self, weights: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Check whether the ``shared`` words meet the overlap threshold in each passage window."""
        return _sliding_sums(
            weights * shared
        ) >= self._how.paraphrase_from * _sliding_sums(weights)

    def _answer(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes and weights of an item's answer, defaulting to its last words."""
        start, end = self._answer_firsts[item : item + 2]
        if start < end:
            return self._answer_words[start:end], self._answer_weights[start:end]
        start, end = self._firsts[item : item + 2]
        suffix = slice(max(start, end - _CLOSING_WORDS), end)
        return self._words[suffix], self._weights[suffix]

    def _has_answer(self, item: int, words: np.ndarray) -> bool:
        (answer, weights), word_set = self._answer(item), set(words.tolist())
        shared = np.array([word in word_set for word in answer.tolist()], bool)
        return bool(weights @ shared >= self._how.paraphrase_from * weights.sum())

    def _states_answer(self, words: Words, text: int, item: int) -> bool:
        """Check whether enough answer words occur close together anywhere in a text."""
        (answer, weights), how = self._answer(item), self._how
        hashes = words.hashes[words.firsts[text] : words.firsts[text + 1]]
        positions = np.flatnonzero(np.isin(hashes, answer))
        matched_words = hashes[positions]
        window_ends = positions + _SPREAD * len(answer)
        matched_weights = np.zeros(len(positions))
        distinct_counts = np.zeros(len(positions), int)
        for word in np.unique(matched_words):
            occurrences = positions[matched_words == word]
            in_window = occurrences.searchsorted(positions) < occurrences.searchsorted(
                window_ends
            )
            matched_weights += in_window * weights[answer == word].sum()
            distinct_counts += in_window
        # A single word can match by chance in a long text, so it must be nearly the whole answer.
        thresholds = np.where(distinct_counts > 1, how.paraphrase_from, how.copy_from)
        return bool((matched_weights >= thresholds * weights.sum()).any())


def longest_common_subsequence(equal: np.ndarray) -> tuple[int, int, int]:
    """Return the length of the longest common subsequence and the first and last row it spans.

    ``equal[i, j]`` is true if word ``i`` of one sequence equals word ``j`` of the other.
    """
    if not len(rows := np.flatnonzero(equal.any(axis=1))):
        return 0, 0, 0
    forward = _lcs_lengths(equal[rows])
    last = forward.index(forward[-1])
    backward = _lcs_lengths(equal[rows[last::-1], ::-1])
    return forward[-1], int(rows[last - backward.index(forward[-1])]), int(rows[last])


def _lcs_lengths(equal: np.ndarray) -> list[int]:
    """Return the LCS length after each row, using the bit-parallel algorithm (Hyyrö, 2004)."""
    state = full_mask = (1 << equal.shape[1]) - 1
    lengths = []
    for matches in (equal @ (1 << np.arange(equal.shape[1]))).tolist():
        state = ((state + (state & matches)) | (state & ~matches)) & full_mask
        lengths.append(equal.shape[1] - state.bit_count())
    return lengths


def _sliding_lcs_lengths(equal: np.ndarray) -> np.ndarray:
    """Return the LCS length of every passage-length column window of each matrix in ``equal``."""
    rows = np.packbits(equal, axis=2, bitorder="little").view("<u8")
    offsets = np.arange(equal.shape[2] - PASSAGE_WORDS + 1, dtype=np.uint64)
    full_mask = (1 << PASSAGE_WORDS) - 1
    state = np.full((len(equal), len(offsets)), full_mask, np.uint64)
    for row in rows.swapaxes(0, 1):
        matches = row >> offsets
        state = ((state + (state & matches)) | (state & ~matches)) & full_mask
    return PASSAGE_WORDS - np.bitwise_count(state)


def _sliding_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row of ``values`` over a passage-length sliding window."""
    sums, width = values.astype(np.float32), 1
    while width < PASSAGE_WORDS:
        sums = sums[:, :-width] + sums[:, width:]
        width = 2 * width
    return sums


def _comparable_passage_starts(in_item: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that start the item's passage or a full-length shifted one."""
    valid_starts = _sliding_sums(in_item) == PASSAGE_WORDS
    valid_starts[:, STRIDE] = True
    return valid_starts


def _approx_isin(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Test row-wise membership of ``hashes`` in ``others``, allowing a few false positives."""
    row_offsets = np.arange(len(hashes))[:, None] * _SLOTS_PER_REGION
    seen = np.zeros(len(hashes) * _SLOTS_PER_REGION, bool)
    seen[row_offsets + (others.view(np.int64) & (_SLOTS_PER_REGION - 1))] = True
    return seen.take(row_offsets + (hashes.view(np.int64) & (_SLOTS_PER_REGION - 1)))


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every n-gram of ``length`` words within one text."""
    starts = np.flatnonzero(
        np.arange(len(words)) + length <= words.firsts[words.owners + 1]
    )
    return starts, span_hashes(words.hashes, starts, starts + length)


def _lookup_ngrams(
    words: Words, length: int, known: Postings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the position and postings of each n-gram of ``length`` words found in ``known``."""
    positions, ngrams = _runs(words, length)
    for i, low, high in zip(*known.ranges(ngrams), strict=True):
        yield positions[i], known.values[low:high]


def _max_weight_window(weights: np.ndarray, width: int) -> slice:
    """Return the slice of ``width`` consecutive ``weights`` with the largest sum."""
    start = np.convolve(weights, np.ones(width), "valid").argmax()
    return slice(start, start + width)


def _find_leaks_by_doc(
    docs: DataFrame, benchmark: DataFrame, how: SearchConfig
) -> DataFrame:
    """Return the ``doc`` key and ``leaks`` of each contaminated document."""
    texts = docs.select(document_key().alias("doc"), text_or_empty())
    with scratch_scope(docs.sparkSession) as keep:
        items = materialize(_items(benchmark, how))
        if num_skipped := items.filter(_is_too_short(col("text"), how)).count():
            logger.warning(
                "%d benchmark items have too few words to be searched for", num_skipped
            )
        space = fit_latent_space(texts, items, how)
        block_results = [
            _search(texts, _build_item_index(block, space, how))
            for block in _split_into_blocks(items, how)
        ]
        max_aggs = (
            F.max(name).alias(name) for name in ("end", "cosine", "in_order", "answer")
        )
        passages = reduce(DataFrame.unionByName, block_results)
        leaks = passages.groupBy("doc", "item_id").agg(
            F.min("start").alias("start"), *max_aggs
        )
        leak = struct(*leaks.drop("doc").columns)
        return keep(
            leaks.groupBy("doc").agg(sort_array(collect_list(leak)).alias("leaks"))
        )


def _items(benchmark: DataFrame, how: SearchConfig) -> DataFrame:
    """Return the distinct items, appending the answer to any text that is too short."""
    answer = (col("answer") if "answer" in benchmark.columns else lit(None)).cast(
        "string"
    )
    text = concat_ws(
        " ", text_or_empty(), when(_is_too_short(text_or_empty(), how), answer)
    )
    columns = col("item_id").cast("long"), text.alias("text"), answer.alias("answer")
    return benchmark.select(*columns).distinct()


def _is_too_short(text: Column, how: SearchConfig) -> Column:
    return _word_count(text) < how.min_words


def _word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"[\p{L}\p{N}]+"))


def _split_into_blocks(items: DataFrame, how: SearchConfig) -> list[DataFrame]:
    """Hash-partition ``item_id, text, answer`` rows into DataFrames of about ``block_bytes``."""
    row_bytes = octet_length(concat_ws(" ", "item_id", "text", "answer"))
    num_blocks = math.ceil(
        (items.agg(F.sum(row_bytes)).first()[0] or 1) / how.block_bytes
    )
    return [
        items.filter(pmod(xxhash64("*"), num_blocks) == block)
        for block in range(num_blocks)
    ]


def _build_item_index(
    items: DataFrame, space: LatentSpace, how: SearchConfig
) -> ItemIndex:
    block = items.toArrow()
    texts = decode_texts(block["text"])
    answers = decode_texts(block["answer"])
    return ItemIndex(block["item_id"].to_pylist(), texts, answers, space, how)


def _search(texts: DataFrame, index: ItemIndex) -> DataFrame:
    """Broadcast ``index`` and find its items' leaked passages in one pass over ``texts``."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    leaks = materialize(
        map_batches(
            texts, partial(_scan, shared=broadcast_index), _LEAKED_PASSAGE_SCHEMA
        )
    )
    broadcast_index.destroy()
    return leaks


def _scan(batches: Batches, shared: Broadcast) -> Iterator[list]:
    for batch, texts in text_slices(batches):
        if leaks := list(shared.value.leaks(Passages(texts))):
            text_indices, *columns = zip(*leaks, strict=True)
            yield [batch["doc"].take(list(text_indices)), *columns]
