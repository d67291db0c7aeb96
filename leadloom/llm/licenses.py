"""Finding license notices in whole texts by conditional compression.

A candidate block is the stretch around a cue word that keeps using the templates' word pairs. It is compressed with
each template as a raw Zstandard dictionary, and the templates are ranked by the bytes that they save. Compression
cannot tell version 2 from version 3, or notice a "not", so a winner is confirmed by its exact differences in wording.
Case, punctuation, line breaks and comment marks are ignored throughout.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadloom.llm.license_templates import (
    TRIGGER_WORDS,
    DECISIVE_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)
from leadloom.llm.texts import apply_text_udf

WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# A block ends after this many word pairs in a row that no template has.
MAX_GAP = 8
# Word edits, as a share of the template's words, up to which a notice is confirmed, and up to which it is reported.
MAX_CONFIRMED_EDIT_RATIO = 0.15
MAX_REPORTED_EDIT_RATIO = 0.3

NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "confirmed": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "notice": pa.string(),
        "saved_bytes": pa.int64(),
        "differences": pa.string(),
    }
)


@dataclass(frozen=True)
class Alignment:
    """The words `start` to `stop` of a block, and how they differ from a template."""

    start: int
    stop: int
    edits: int
    differences: list[str]
    """In order, each word of the template that is missing with `-`, and each word that is added with `+`."""


@dataclass(frozen=True)
class Match:
    """A template that was found in a block."""

    license: str
    confirmed: bool
    saved_bytes: int
    alignment: Alignment


def align(template: Sequence[str], block: Sequence[str]) -> Alignment:
    """The first stretch of `block` that is the fewest word edits away from `template` (Sellers, 1980)."""
    unequal = np.array(template, object)[:, None] != np.array(block, object)
    steps = np.arange(len(block) + 1)
    costs = np.zeros((len(template) + 1, len(block) + 1), np.int64)
    for row in range(len(template)):
        costs[row + 1, 0] = row + 1
        costs[row + 1, 1:] = np.minimum(
            costs[row, :-1] + unequal[row], costs[row, 1:] + 1
        )
        costs[row + 1] = np.minimum.accumulate(costs[row + 1] - steps) + steps

    stop = int(costs[-1].argmin())
    row, column, differences = len(template), stop, []
    while row:
        if (
            column
            and costs[row, column]
            == costs[row - 1, column - 1] + unequal[row - 1, column - 1]
        ):
            row, column = row - 1, column - 1
            differences += (
                [f"+{block[column]}", f"-{template[row]}"]
                if unequal[row, column]
                else []
            )
        elif costs[row, column] == costs[row - 1, column] + 1:
            row -= 1
            differences.append(f"-{template[row]}")
        else:
            column -= 1
            differences.append(f"+{block[column]}")
    return Alignment(column, stop, int(costs[-1, stop]), differences[::-1])


class LicenseScanner:
    """The templates, ready for use inside a task."""

    def __init__(self, templates: Sequence[Template], cues: Sequence[str]):
        self.templates = list(templates)
        self.cues = frozenset(cues)
        self.wordings = [WORD.findall(template.text.lower()) for template in templates]
        for template, wording in zip(templates, self.wordings):
            if self.cues.isdisjoint(wording):
                raise ValueError(
                    f"A template of {template.license} has no cue word, so it could never be found"
                )
        self.word_counts = [Counter(wording) for wording in self.wordings]
        self.pairs = {pair for wording in self.wordings for pair in pairwise(wording)}
        self.reach = (
            int(max(map(len, self.wordings)) * (1 + MAX_REPORTED_EDIT_RATIO)) + 1
        )

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """The notices of each text."""
        has_cue = pc.match_substring_regex(
            texts, "|".join(self.cues), ignore_case=True
        ).to_pylist()
        found = [
            list(self.notices(texts[row].as_py())) if cued else []
            for row, cued in enumerate(has_cue)
        ]
        return pa.array(found, pa.list_(NOTICE_ARROW_TYPE))

    def notices(self, text: str) -> Iterator[tuple]:
        """The fields of `NOTICE` for each notice of a text, from left to right. Notices never overlap."""
        spans = list(WORD.finditer(text))
        words = [span[0].lower() for span in spans]
        done = 0
        for cue in (place for place, word in enumerate(words) if word in self.cues):
            if cue < done:
                continue
            start, stop = self._block(words, cue, done)
            while match := self.best_match(words[start:stop]):
                first, last = (
                    start + match.alignment.start,
                    start + match.alignment.stop,
                )
                if first <= cue < last:
                    negation = [
                        f"+{word}"
                        for word in words[max(first - 1, 0) : first]
                        if word in NEGATIONS
                    ]
                    begin = spans[first].start()
                    end = spans[last - 1].end()
                    done = last
                    differences = " ".join(negation + match.alignment.differences)
                    confirmed = match.confirmed and not negation
                    yield match.license, confirmed, begin, end, text[
                        begin:end
                    ], match.saved_bytes, differences
                    break
                # That is a neighbouring notice, which has a cue of its own.
                start, stop = (start, first) if cue < first else (last, stop)

    def ranking(self, block: Sequence[str]) -> list[tuple[int, int]]:
        """The number of each template that shortens the block, and the bytes saved: most first, then shortest first."""
        content = " ".join(block).encode()
        alone, *sizes = (
            len(compressor.compress(content)) for compressor in self._compressors
        )
        order = sorted(
            range(len(sizes)),
            key=lambda number: (sizes[number], len(self.wordings[number])),
        )
        return [
            (number, alone - sizes[number]) for number in order if sizes[number] < alone
        ]

    def best_match(self, block: Sequence[str]) -> Match | None:
        """The highest ranked template that is confirmed, or else the highest ranked one that is close."""
        nearest, held = None, Counter(block)
        for number, saved in self.ranking(block):
            wording = self.wordings[number]
            if (
                self.word_counts[number] - held
            ).total() > MAX_REPORTED_EDIT_RATIO * len(wording):
                continue
            found = align(wording, block)
            is_decisive = any(
                word[1:] in DECISIVE_WORDS or word[1].isdigit()
                for word in found.differences
            )
            confirmed = (
                found.edits <= MAX_CONFIRMED_EDIT_RATIO * len(wording)
                and not is_decisive
            )
            match = Match(self.templates[number].license, confirmed, saved, found)
            if confirmed:
                return match
            if nearest is None and found.edits <= MAX_REPORTED_EDIT_RATIO * len(
                wording
            ):
                nearest = match
        return nearest

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One without a dictionary, then one for each template."""
        dictionaries = [
            zstandard.ZstdCompressionDict(
                " ".join(wording).encode().center(64), zstandard.DICT_TYPE_RAWCONTENT
            )
            for wording in self.wordings
        ]
        return [
            zstandard.ZstdCompressor(level=6, dict_data=content)
            for content in [None, *dictionaries]
        ]

    def _block(self, words: Sequence[str], cue: int, earliest: int) -> tuple[int, int]:
        def edge(places: range) -> int:
            last = cue
            for place in places:
                if abs(place - last) > MAX_GAP:
                    break
                if (words[place], words[place + 1]) in self.pairs:
                    last = place
            return last

        lowest = max(earliest, cue - self.reach)
        highest = min(len(words) - 1, cue + self.reach)
        start = edge(range(cue - 1, lowest - 1, -1))
        stop = edge(range(cue, highest)) + 2
        # The margin takes in a changed word at either end of a notice.
        return max(earliest, start - 2), stop + 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = TRIGGER_WORDS,
) -> DataFrame:
    """One row for each notice: `doc_id` and the fields of `NOTICE`. Nothing is shuffled.

    `start` and `end` count code points from 0, and `notice` is the text between them. A notice whose `differences` are
    many, or touch a number, a negation or a license's name, is not `confirmed`; `license` is then only the nearest one.
    Of templates that save the same, the shorter and then the earlier wins. A text that is null, empty or without a
    notice gives no row. Every row is scanned, whether its id is null or repeats. Other columns are dropped.
    """
    layout = f"array<{from_arrow_type(NOTICE_ARROW_TYPE).simpleString()}>"
    return docs.select(
        "doc_id",
        F.inline(apply_text_udf(docs, LicenseScanner(templates, cues).scan, layout)),
    )
