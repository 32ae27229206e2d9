"""Detect license notices using conditional compression.

The words around a cue such as "license" form a candidate block. If the block contains a template, using that template
as the compression dictionary saves roughly the template's length. Templates are ranked by that saving, and the top
candidates are verified word by word, because compression barely registers a single word that distinguishes two
licenses. The scan requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cityshade.llm.documents import limit_arrow_batch_size
from cityshade.llm.edit_distance import find_closest_match
from cityshade.llm.license_templates import CUE_WORDS, DISTINGUISHING_WORDS, TEMPLATES
from cityshade.llm.words import Words, map_chunks

# Minimum saving, as a fraction of the template's length, for a template to be a candidate.
MIN_COMPRESSION_SAVING = 0.2

# Longer blocks are split into overlapping chunks to bound the cost of verifying a notice.
BLOCK_WORDS = 256

_WORDS_TYPE = pa.list_(pa.string())
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": "string",
            "start": "int32",
            "stop": "int32",
            "saving": "double",
            "missing": _WORDS_TYPE,
            "added": _WORDS_TYPE,
        }
    )
)


class Notice(NamedTuple):
    """A license match at word offsets `start` to `stop`, with the words missing or added relative to its template."""

    license: str
    start: int
    stop: int
    saving: float
    missing: list[bytes]
    added: list[bytes]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: Sequence[str] = CUE_WORDS,
    error_rate: float = 0.15,
) -> DataFrame:
    """Add the sorted `licenses` detected in each `text`, and its `notices` in order of appearance (see `Notice`).

    `templates` holds (license, template text) pairs. Texts are compared word by word, lowercased and without ASCII
    punctuation. A notice may differ from its template by `error_rate` edits per word, but not in a version number or
    a distinguishing word. When notices overlap, the one with the most matching words is kept, with ties broken by
    the higher compression saving.

    Null and empty texts have no notices. Rows are scanned independently, so duplicate rows get the same result and
    empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    # Validate the templates on the driver to fail fast, before any task runs.
    _Scanner(templates, cues, error_rate)

    @F.arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(templates, cues, error_rate)
        return (map_chunks(scanner.scan, texts) for texts in batches)

    scanned = documents.withColumn("notices", find_notices(F.make_valid_utf8("text")))
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct("notices.license"))
    )


class _Template(NamedTuple):
    license: str
    words: list[bytes]
    size: int
    budget: int
    compressor: zstandard.ZstdCompressor


class _Scanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        cues: Sequence[str],
        error_rate: float,
    ):
        self.cues = Words.normalised(pa.array(cues)).hashes()
        self.plain = _build_compressor(None)
        self.decisive = {word.encode() for word in DISTINGUISHING_WORDS}
        self.templates = []
        self.reach = 0
        self.overlap = 0
        for license_id, template_text in templates:
            tokens = Words.normalised(pa.array([template_text]))
            words = tokens.data.split()
            cue_positions = np.flatnonzero(np.isin(tokens.hashes(), self.cues))
            if not len(cue_positions):
                raise ValueError(f"No cue occurs in the template {template_text!r}.")
            text = b" ".join(words)
            max_edits = int(len(words) * error_rate)
            self.templates.append(
                _Template(
                    license_id, words, len(text), max_edits, _build_compressor(text)
                )
            )
            # The block must cover the whole notice, even if an edit removed one of its cues.
            self.reach = max(
                self.reach,
                np.diff(cue_positions, prepend=0, append=len(words)).max() + max_edits,
            )
            self.overlap = max(self.overlap, len(words) + max_edits + 2)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license notices found in each text."""
        words = Words.normalised(texts)
        notices_by_row = [[] for _ in texts]
        for row, start, stop in self._blocks(words):
            notices_by_row[row] += self._notices(
                words.spelled(start, stop), start - int(words.bounds[row])
            )
        return pa.array(
            [_remove_overlaps(notices) for notices in notices_by_row], _NOTICES_TYPE
        )

    def _blocks(self, words: Words) -> Iterator[tuple[int, int, int]]:
        cue_positions = np.flatnonzero(np.isin(words.hashes(), self.cues))
        rows = words.text_of(cue_positions)
        group_starts = np.flatnonzero(
            (np.diff(rows, prepend=-1) > 0)
            | (np.diff(cue_positions, prepend=0) > 2 * self.reach)
        )
        for group_start, group_stop in pairwise([*group_starts, len(cue_positions)]):
            row = rows[group_start]
            start = max(cue_positions[group_start] - self.reach, words.bounds[row])
            stop = min(
                cue_positions[group_stop - 1] + self.reach + 1, words.bounds[row + 1]
            )
            for chunk_start in range(
                start, max(start + 1, stop - self.overlap), BLOCK_WORDS
            ):
                yield row, chunk_start, min(
                    stop, chunk_start + BLOCK_WORDS + self.overlap
                )

    def _notices(self, block: list[bytes], offset: int) -> list[Notice]:
        # Pad the text because the compressor does not find matches in the last few bytes of its input.
        text = b" " + b" ".join(block) + b" .,;:!?()"
        base_size = len(self.plain.compress(text))
        savings = [
            (base_size - len(template.compressor.compress(text))) / template.size
            for template in self.templates
        ]
        ranked = sorted(zip(savings, self.templates), key=lambda pair: -pair[0])
        vocabulary = set(block)
        return [
            Notice(
                template.license, start + offset, stop + offset, saving, missing, added
            )
            for saving, template in ranked
            if saving >= MIN_COMPRESSION_SAVING
            and sum(word not in vocabulary for word in template.words)
            <= template.budget
            for start, stop, missing, added in self._confirmed(template, block)
        ]

    def _confirmed(
        self, template: _Template, block: list[bytes]
    ) -> Iterator[tuple[int, int, list, list]]:
        pending_ranges = [(0, len(block))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            if match := find_closest_match(
                template.words, block[low:high], template.budget
            ):
                start, stop = low + match.start, low + match.stop
                pending_ranges += [(low, start), (stop, high)]
                missing, added = _diff_words(template.words, block[start:stop])
                is_negated = b"not" in block[max(0, start - 2) : start]
                same_version = _extract_versions(template.words) == _extract_versions(
                    block[start:stop]
                )
                if (
                    same_version
                    and not is_negated
                    and self.decisive.isdisjoint(missing + added)
                ):
                    yield start, stop, missing, added


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a zstd compressor with an optional raw-content dictionary.

    The fast strategy with a target length leaves literals uncompressed, so each matched byte saves one byte.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=12,
        window_log=17,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        b"  %b        " % dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=raw_dict)


def _diff_words(
    expected: list[bytes], actual: list[bytes]
) -> tuple[list[bytes], list[bytes]]:
    missing, added = [], []
    if expected != actual:
        for tag, start, stop, actual_start, actual_stop in SequenceMatcher(
            None, expected, actual, False
        ).get_opcodes():
            if tag != "equal":
                missing += expected[start:stop]
                added += actual[actual_start:actual_stop]
    return missing, added


def _extract_versions(words: list[bytes]) -> list[bytes]:
    """Return the numeric tokens, excluding license clause numbers."""
    clause_openers = (b"redistributions", b"neither")
    return [
        word
        for word, next_word in pairwise([*words, b""])
        if word.isdigit() and next_word not in clause_openers
    ]


def _remove_overlaps(notices: list[Notice]) -> list[Notice]:
    def rank_key(notice: Notice) -> tuple:
        return (
            2 * len(notice.added) + len(notice.missing) - (notice.stop - notice.start),
            -notice.saving,
        )

    selected, covered_positions = [], set()
    for notice in sorted(notices, key=rank_key):
        if covered_positions.isdisjoint(range(notice.start, notice.stop)):
            covered_positions.update(range(notice.start, notice.stop))
            selected.append(notice)
    return sorted(selected, key=lambda notice: notice.start)
