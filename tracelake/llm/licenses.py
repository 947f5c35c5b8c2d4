"""License scanning: detect notices of known licenses anywhere in a text.

Templates are partitioned by size. For each partition, a text is split into sliding windows with 50% overlap, so that
any notice fits entirely within one window. MinHash LSH retrieves candidate templates for each window, using enough
bands to recall the least similar true match. Each candidate is then verified by computing exact shingle containment.

Related licenses differ by only a word or two, which no containment threshold can detect. Templates therefore mark
required phrases with square brackets. A notice must contain each one verbatim, and not as part of a longer name.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracelake.llm.license_texts import TEMPLATES
from tracelake.llm.minhash import (
    BandIndex,
    min_bands_required,
    min_shared_shingles,
    shingle_set,
    partition_by_size,
)
from tracelake.llm.rows import map_texts, with_struct_fields_once
from tracelake.llm.words import (
    Windows,
    folded,
    hash_windows,
    shingles,
    expand_ranges,
    start_offsets,
)

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
BAND_ROWS = 2
# False negative rate: the probability that a notice exactly at the threshold shares no band with its template.
MISS_PROBABILITY = 1e-6
# Maximum length of a notice relative to its template, to allow for filled-in names and years.
MAX_WINDOW_RATIO = 1.25

_REQUIRED_PHRASE_PATTERN = re.compile(r"\[([^\W_].*?)]", re.DOTALL)
# A word, plus any hyphen or dot that joins it to the next word, as in "MIT-0" and "2.1".
_WORD_PATTERN = re.compile(r"([^\W_]+)([-‐‑.](?=[^\W_]))?")
# Suffixes that do not change which license or version is meant: "3.0", "GPL-2.0-only", "-or-later".
_NEUTRAL_SUFFIXES = (b"only", b"or", b"license")

_ALPHABET_BITS = 18
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct(
    {"licenses": pa.list_(pa.string()), "notices": pa.list_(_NOTICE_TYPE)}
)


class _Match(NamedTuple):
    """A template matched in a window, with the positions of the words that its shingles cover in the text."""

    license: str
    containment: float
    words: frozenset[int]


class _TokenizedText:
    """The `words` of a text, normalized as in `folded`, with a flag for whether each is joined to the next."""

    def __init__(self, text: bytes) -> None:
        tokens = _WORD_PATTERN.findall(text.decode(errors="replace").casefold())
        self.words = [word.encode() for word, _ in tokens]
        self._tied = [bool(joiner) for _, joiner in tokens]

    def say(self, phrase: _TokenizedText, start: int) -> bool:
        """Return whether `phrase` occurs at `start` without being part of a longer name or version."""
        end = start + len(phrase.words)
        if (
            start < 0
            or self.words[start:end] != phrase.words
            or (start > 0 and self._tied[start - 1])
        ):
            return False
        if phrase.words[-1].isdigit():
            # A number that follows a name without being joined to it is not part of the name.
            if any(phrase._tied[-2:]) and not self._tied[end - 2]:
                return False
            end += self._tied[end - 1] and self.words[end] == b"0"
        return not self._tied[end - 1] or self.words[end] in _NEUTRAL_SUFFIXES


class _TemplatePartition:
    """Templates of similar size, with a window size and LSH index tuned for them."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        shingle_words: int,
        min_containment: float,
    ) -> None:
        self.shingle_words = shingle_words
        self._licenses, raw_texts = zip(*templates)
        texts = [folded(raw_text.encode()) for raw_text in raw_texts]
        self._telling = [
            [
                _TokenizedText(phrase.encode())
                for phrase in _REQUIRED_PHRASE_PATTERN.findall(text)
            ]
            for text in raw_texts
        ]
        self._shingles = [shingle_set(text, shingle_words) for text in texts]
        self._needed = [
            min_shared_shingles(len(ngrams), min_containment)
            for ngrams in self._shingles
        ]
        hashes, lengths, _ = hash_windows(texts, shingle_words)
        self._stride = math.ceil(MAX_WINDOW_RATIO * lengths.max())
        min_similarity = min(
            n_shared / (2 * self._stride + len(ngrams) - n_shared)
            for ngrams, n_shared in zip(self._shingles, self._needed)
        )
        n_bands = min_bands_required(min_similarity, BAND_ROWS, MISS_PROBABILITY)
        self._bands = BandIndex(hashes, lengths, n_bands, BAND_ROWS)
        self._alphabet = np.zeros(2**_ALPHABET_BITS, bool)
        self._alphabet[hashes >> 64 - _ALPHABET_BITS] = True

    def retrieve(self, shingled: Windows) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, window start position, template index) for each LSH collision."""
        hashes, n_shingles, _ = shingled
        text_idx, window_idx = expand_ranges(
            np.zeros_like(n_shingles), -(-n_shingles // self._stride)
        )
        offsets = window_idx * self._stride
        starts = start_offsets(n_shingles)[text_idx] + offsets
        counts = np.minimum(2 * self._stride, n_shingles[text_idx] - offsets)
        # Signatures are expensive, so skip windows with too few shingles that could belong to a template.
        cumulative_hits = np.append(
            0, np.cumsum(self._alphabet[(hashes >> 64 - _ALPHABET_BITS).view(np.int64)])
        )
        eligible = np.flatnonzero(
            cumulative_hits[starts + counts] - cumulative_hits[starts]
            >= min(self._needed)
        )
        for window, template_idx in self._bands.collisions(
            hashes, starts[eligible], counts[eligible]
        ):
            yield int(text_idx[eligible[window]]), int(
                offsets[eligible[window]]
            ), template_idx

    def verify(
        self, text: _TokenizedText, first_word: int, template_idx: int
    ) -> _Match | None:
        """Return a match if the window meets the containment threshold and has every required phrase, else None."""
        size = self.shingle_words
        template_shingles = self._shingles[template_idx]
        window = shingles(
            text.words[first_word : first_word + 2 * self._stride + size - 1], size
        )
        matched = {
            pos: shingle
            for pos, shingle in enumerate(window, first_word)
            if shingle in template_shingles
        }
        if (n_shared := len(set(matched.values()))) < self._needed[template_idx]:
            return None
        covered = frozenset(pos + offset for pos in matched for offset in range(size))
        for phrase in self._telling[template_idx]:
            if not any(
                text.say(phrase, pos + offset)
                for pos in covered
                for offset in (-len(phrase.words), 0, 1)
            ):
                return None
        return _Match(
            self._licenses[template_idx], n_shared / len(template_shingles), covered
        )


def _select_best_matches(matches: set[_Match]) -> list[tuple[str, float, int, int]]:
    """Keep the best-scoring match for each passage. Matches often overlap because licenses share much wording."""
    covered, notices = set(), []
    for match in sorted(
        matches,
        key=lambda m: (-m.containment * len(m.words), m.license, sorted(m.words)),
    ):
        if 2 * len(match.words & covered) <= len(match.words):
            new_words = match.words - covered
            notices.append(
                (
                    match.license,
                    match.containment,
                    min(new_words),
                    max(new_words) - min(new_words) + 1,
                )
            )
            covered |= new_words
    return sorted(notices, key=lambda notice: notice[2])


class LicenseScanner:
    """Detects license notices in texts. Templates are (license, text) pairs; a license may have several."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        shingle_words: int,
        min_containment: float,
    ) -> None:
        prepared = [(name, text or "") for name, text in templates]
        self._partitions = [
            _TemplatePartition([prepared[i] for i in indices], size, min_containment)
            for size, indices in partition_by_size(
                [folded(text.encode()) for _, text in prepared], shingle_words
            )
        ]

    def scan(
        self, texts: list[bytes]
    ) -> list[tuple[list[str], list[tuple[str, float, int, int]]]]:
        """Return the licenses and notices found in each text."""
        notices_per_text = map(_select_best_matches, self.matches(texts))
        return [
            (sorted({notice[0] for notice in notices}), notices)
            for notices in notices_per_text
        ]

    def matches(self, texts: list[bytes]) -> list[set[_Match]]:
        """Return all template matches for each text, including overlapping ones."""
        normalized = list(map(folded, texts))
        candidates = defaultdict(list)
        shingled = {
            size: hash_windows(normalized, size)
            for size in {part.shingle_words for part in self._partitions}
        }
        for partition in self._partitions:
            for text_idx, first_word, template_idx in partition.retrieve(
                shingled[partition.shingle_words]
            ):
                candidates[text_idx].append((partition, first_word, template_idx))
        verified = [set() for _ in texts]
        for text_idx, text_candidates in candidates.items():
            tokenized = _TokenizedText(texts[text_idx])
            verified[text_idx] = {
                partition.verify(tokenized, *candidate)
                for partition, *candidate in text_candidates
            } - {None}
        return verified


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add each document's distinct `licenses`, sorted, and its `notices` in reading order.

    Each notice has a `license`, the `containment` of the template's shingles, and a span given by `first_word` and
    `n_words`, counted in alphanumeric tokens. Case and punctuation are ignored, and a license or version without a
    template is not misreported as a related license. Null or empty text yields two empty lists. Rows are scanned
    independently, so ids may be null or duplicated, and no shuffle is needed.
    """
    scanner = LicenseScanner(templates, shingle_words, min_containment)
    return with_struct_fields_once(docs, map_texts("text", scanner.scan, _RESULT_TYPE))
