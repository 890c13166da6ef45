"""License detection using n-gram diagonal voting.

Each document's word n-grams are joined to an inverted index of template n-grams. Each hit votes for a diagonal, the
offset between its document and template positions. An exact copy votes for a single diagonal; insertions and deletions
shift votes to neighbouring diagonals, which are merged. Spans with enough votes are verified by word-level alignment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from burnshed.llm.license_texts import (
    LICENSE_NAME_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from burnshed.llm.texts import to_list_array, row_key, with_text_columns
from burnshed.llm.words import ALPHANUMERIC, TokenizedTexts, hash_word_windows
from burnshed.operators.partitioning import join_lookup

_PHRASE_SCHEMA = (
    "n_words long, places array<struct<word: long, label: string>>, electable boolean"
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "first_word": pa.int64(),
            "last_word": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_NAME_PHRASES,
    ngram_size: int = 3,
    max_edit_ratio: float = 0.2,
) -> DataFrame:
    """Find exact matches of ``phrases`` and fuzzy matches of ``templates`` in each document.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    Up to ``max_edit_ratio`` of a template's words may be edited, except the keywords that distinguish licenses.
    Templates so short that edits could break every n-gram of ``ngram_size`` words use smaller n-grams.
    Overlapping matches are resolved by most keywords, then most matching words, then earliest position.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_base`` (phrase match count), ``first_word`` and
    ``last_word`` (start positions of the first and last phrase match), ``base_labels`` (phrase labels), ``labels``
    (phrase and template labels), ``score`` (highest template similarity) and ``matches`` (template matches).

    Null or empty text yields zero words, null positions, empty labels and a score of 0. Duplicate rows and null ids are
    processed like any other row. Empty input returns no rows, and other input columns are ignored.
    """
    hashed_templates = [
        _HashedTemplate.of(template, ngram_size, max_edit_ratio)
        for template in templates
    ]
    hashed_phrases = [(_hash_words(phrase), label) for phrase, label in phrases.items()]

    def scan_batch(texts: list[bytes]) -> dict:
        words = _split_words(texts)
        hashes = words.hashes()
        positions = [[] for _ in texts]
        for phrase, label in hashed_phrases:
            for text_idx, word_idx in _find_phrase_positions(
                hashes, words.offsets, phrase
            ):
                positions[text_idx].append((word_idx, label))
        return {
            "n_words": words.counts,
            "places": positions,
            "electable": _has_enough_ngram_hits(
                hashes, words.offsets, hashed_templates
            ),
        }

    def verify_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist())
        return pa.array(
            [
                (
                    _verify_spans(text, candidates, hashed_templates)
                    if text and candidates
                    else []
                )
                for text, candidates in pairs
            ],
            _MATCHES_TYPE,
        )

    docs = docs.select(F.struct("doc_id", row_key().alias("key")).alias("row"), "text")
    # Null out texts without enough n-gram hits for any template, so only candidate texts are carried through the join.
    scanned = with_text_columns(docs, scan_batch, _PHRASE_SCHEMA).withColumn(
        "text", F.expr("if(electable, text, null)")
    )
    candidate_spans = _find_candidate_spans(docs, hashed_templates)
    candidate_text = F.when(F.isnotnull("spans"), F.col("text"))
    verified = scanned.join(candidate_spans, "row", "left").withColumn(
        "matches",
        F.arrow_udf(verify_batch, from_arrow_type(_MATCHES_TYPE))(
            candidate_text, "spans"
        ),
    )
    return verified.select(
        "row.doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union("places.label", "matches.label")), ","
        ).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        "matches",
    )


@dataclass(frozen=True)
class _HashedTemplate:
    """A template's word, keyword and n-gram hashes, with its n-gram size (``width``) and edit limit (``edits``)."""

    label: str
    words: np.ndarray
    key: np.ndarray
    grams: np.ndarray
    width: int
    edits: int

    @classmethod
    def of(
        cls, template: LicenseTemplate, ngram_size: int, max_edit_ratio: float
    ) -> _HashedTemplate:
        words = _hash_words(template.text)
        keywords = _hash_words(template.key_words or "")
        max_edits = int(max_edit_ratio * len(words))
        if max_edits >= len(words) or not np.isin(keywords, words).all():
            raise ValueError(
                f"A template needs more words than edits, its key words among them; got {template}."
            )
        # Fit max_edits + 1 disjoint n-grams in the template, so at least one remains intact after editing.
        width = min(ngram_size, len(words) // (max_edits + 1))
        ngrams = hash_word_windows(words, np.array([0, len(words)]), width)[0].view(
            np.int64
        )
        return cls(template.label, words, keywords, ngrams, width, max_edits)

    @property
    def quorum(self) -> int:
        """The minimum number of n-gram hits in a match, given that each edit breaks at most ``width`` n-grams."""
        return len(self.grams) - self.width * self.edits


def _has_enough_ngram_hits(
    hashes: np.ndarray, offsets: np.ndarray, templates: Sequence[_HashedTemplate]
) -> list[bool]:
    """Flag texts that reach any template's minimum n-gram hit count. Only these can contain a candidate span."""
    template_ngrams = pa.array(
        np.concatenate([[0], *(template.grams for template in templates)])
    )
    hits_by_text = defaultdict(set)
    for width in {template.width for template in templates}:
        ngrams, starts, _ = hash_word_windows(hashes, offsets, width)
        is_hit = pc.is_in(ngrams.view(np.int64), template_ngrams).to_numpy(
            zero_copy_only=False
        )
        for text_idx, ngram in zip(
            np.searchsorted(offsets, starts[is_hit], side="right") - 1,
            ngrams[is_hit].view(np.int64),
        ):
            hits_by_text[text_idx].add(ngram)
    return [
        text_idx in hits_by_text
        and any(
            sum(map(hits_by_text[text_idx].__contains__, template.grams))
            >= template.quorum
            for template in templates
        )
        for text_idx in range(len(offsets) - 1)
    ]


def _find_candidate_spans(
    docs: DataFrame, templates: Sequence[_HashedTemplate]
) -> DataFrame:
    """Return the ``spans`` of each ``row`` that reach a template's minimum n-gram hit count."""
    widths = {f"grams_{template.width}": template.width for template in templates} or {
        "grams_1": 1
    }

    def hash_ngrams(texts: list[bytes]) -> dict:
        words = _split_words(texts)
        hashes = words.hashes()
        ngrams_by_column = {
            name: hash_word_windows(hashes, words.offsets, width)
            for name, width in widths.items()
        }
        return {
            name: to_list_array(values.view(np.int64), offsets)
            for name, (values, _, offsets) in ngrams_by_column.items()
        }

    hashed = with_text_columns(
        docs, hash_ngrams, ", ".join(f"{name} array<long>" for name in widths)
    )
    by_width = hashed.select("row", F.explode(F.array(*widths)).alias("grams"))
    doc_ngrams = by_width.select("row", F.posexplode("grams").alias("word", "gram"))
    index = docs.sparkSession.createDataFrame(_build_ngram_index(templates))
    votes = join_lookup(doc_ngrams, index, ["gram"], ["row", "word"])

    group_keys = ["row", "template", "length", "edits", "quorum"]
    diagonal = F.col("diagonal")
    max_edits = F.col("edits")
    diagonals = votes.groupBy(
        *group_keys, (F.col("word") - F.col("template_word")).alias("diagonal")
    ).agg(F.collect_set("template_word").alias("voters"))
    diagonal_window = Window.partitionBy(*group_keys).orderBy(diagonal)
    bands = diagonals.withColumn(
        "apart", diagonal - F.lag(diagonal).over(diagonal_window) > max_edits
    ).withColumn("band", F.count_if("apart").over(diagonal_window))
    spans = bands.groupBy(*group_keys, "band").agg(
        F.greatest(F.min(diagonal) - max_edits, F.lit(0)).alias("first"),
        (F.max(diagonal) + F.col("length") + max_edits).alias("end"),
        F.size(F.array_distinct(F.flatten(F.collect_list("voters")))).alias("votes"),
    )
    candidates = spans.where(F.col("votes") >= F.col("quorum"))
    return candidates.groupBy("row").agg(
        F.collect_list(F.struct("template", "first", "end")).alias("spans")
    )


def _build_ngram_index(templates: Sequence[_HashedTemplate]) -> pa.Table:
    columns = ["gram", "template", "template_word", "length", "edits", "quorum"]
    entries = [
        dict(
            zip(
                columns,
                (
                    ngram,
                    template_idx,
                    position,
                    len(template.words),
                    template.edits,
                    template.quorum,
                ),
            )
        )
        for template_idx, template in enumerate(templates)
        for position, ngram in enumerate(template.grams.tolist())
    ]
    return pa.Table.from_pylist(entries, pa.schema(dict.fromkeys(columns, pa.int64())))


def _verify_spans(
    text: bytes, spans: list[dict], templates: Sequence[_HashedTemplate]
) -> list[tuple]:
    hashes = _split_words([text]).hashes()
    candidates = []
    for span in spans:
        template = templates[span["template"]]
        distances, starts = _align_template(
            template.words, hashes[span["first"] : span["end"]]
        )
        for end_offset in np.flatnonzero(distances <= template.edits).tolist():
            start = span["first"] + int(starts[end_offset])
            end = span["first"] + end_offset
            distance = int(distances[end_offset])
            if np.isin(template.key, hashes[start:end]).all():
                length = len(template.words)
                sort_key = -len(template.key), distance - length, start, distance
                candidates.append(
                    (sort_key, start, end, template.label, 1 - distance / length)
                )
    covered, matches = np.zeros(len(hashes), bool), []
    for _, start, end, label, similarity in sorted(candidates):
        if not covered[start:end].any():
            covered[start:end] = True
            matches.append((label, start, end - 1, similarity))
    return sorted(matches, key=lambda match: match[1])


def _align_template(
    template: np.ndarray, span: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word-level edit distance and start of the best template alignment ending at each span position."""
    # Each DP cell encodes distance * edit_cost plus the alignment's start offset, measured back from the span's end.
    edit_cost = len(span) + 1
    dp_row = np.arange(edit_cost)[::-1]
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in template:
        next_row = dp_row + edit_cost
        next_row[1:] = np.minimum(
            next_row[1:], dp_row[:-1] + edit_cost * (span != word)
        )
        dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    return dp_row // edit_cost, len(span) - dp_row % edit_cost


def _split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts.split(texts, ALPHANUMERIC, lower=True)


def _hash_words(text: str) -> np.ndarray:
    return _split_words([text.encode()]).hashes()


def _find_phrase_positions(
    hashes: np.ndarray, offsets: np.ndarray, phrase: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return the text index and starting word index of each occurrence of the phrase."""
    starts = np.flatnonzero(
        hashes[: max(len(hashes) - len(phrase) + 1, 0)] == phrase[0]
    )
    for i in range(1, len(phrase)):
        starts = starts[hashes[starts + i] == phrase[i]]
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + len(phrase) <= offsets[text_indices + 1]
    return zip(
        text_indices[in_bounds].tolist(),
        (starts - offsets[text_indices])[in_bounds].tolist(),
    )
