"""Apply the fill-in-the-middle (FIM) transformation to documents (Bavarian et al., 2022).

Each text is split into a prefix, middle and suffix, each preceded by a sentinel, and the middle is
moved to the end. Split points are measured in code points but applied to UTF-8 bytes without
decoding. Offsets are converted with a sparse index of each batch's multibyte characters; everywhere
else, one byte is one code point.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.llm.batches import encode_utf8

LINES, CHARACTERS = "lines", "characters"
# Output formats: unchanged, prefix-suffix-middle (PSM) and suffix-prefix-middle (SPM).
PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Minimum lead bytes of two-, three- and four-byte UTF-8 sequences.
_LEAD_BYTES = np.array([0xC0, 0xE0, 0xF0], np.uint8)
_HEX_DIGITS_PER_DRAW = 8
_CUT_FIELDS = ("units", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


class MultibyteIndex:
    """Converts between byte and code point offsets in a valid UTF-8 buffer.

    Stores the start offset of each multibyte character and the cumulative number of continuation
    bytes before it. The index is empty for ASCII text.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._byte_starts = np.flatnonzero(data >= _LEAD_BYTES[0])
        continuation_counts = np.searchsorted(
            _LEAD_BYTES, data[self._byte_starts], side="right"
        )
        self._excess_before = np.concatenate(([0], continuation_counts.cumsum()))
        self._char_starts = self._byte_starts - self._excess_before[:-1]

    def __len__(self) -> int:
        return len(self._byte_starts)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets
            - self._excess_before[np.searchsorted(self._byte_starts, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._char_starts, char_offsets)]
        )


@dataclass(frozen=True)
class Sentinels:
    """Markers for the start of each segment. None may contain or overlap another, or overlap itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = self.prefix, self.suffix, self.middle
        suffix_pairs = (
            (left[i:], right)
            for left, right in product(tokens, tokens)
            for i in range(1, len(left))
        )
        if any(a in b for a, b in permutations(tokens, 2)) or any(
            b.startswith(a) for a, b in suffix_pairs
        ):
            raise ValueError(
                "overlapping sentinels could not be told from the text beside them"
            )

    def occur_in(self, text: Column) -> Column:
        """Return whether the text contains any sentinel."""
        return (
            text.contains(self.prefix)
            | text.contains(self.suffix)
            | text.contains(self.middle)
        )


@dataclass(frozen=True)
class Infilling:
    """Settings for the FIM transformation.

    Texts are split on ``unit`` boundaries (lines or characters). ``percent`` of the texts are
    transformed, and ``suffix_first_percent`` of those use the SPM format.
    """

    unit: str = LINES
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if self.unit not in (LINES, CHARACTERS):
            raise ValueError(f"the unit must be {LINES} or {CHARACTERS}")


def _get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def choose_cuts(texts: pa.Array, draws: np.ndarray, unit: str) -> pa.StructArray:
    """Return each text's unit count and prefix and middle lengths, given two rows of random draws."""
    data, byte_bounds = _get_text_buffers(texts)
    index = MultibyteIndex(data)

    def sample_segment_starts(bounds: np.ndarray) -> np.ndarray:
        """Return the unit indices where each text's prefix, middle and suffix start."""
        return np.vstack(
            [bounds[:-1], bounds[:-1] + np.sort(draws % (np.diff(bounds) + 1), axis=0)]
        )

    if unit == LINES:
        line_starts = np.union1d(byte_bounds, np.flatnonzero(data == ord("\n")) + 1)
        unit_bounds = np.searchsorted(line_starts, byte_bounds)
        byte_cuts = line_starts[sample_segment_starts(unit_bounds)]
        char_cuts = index.to_chars(byte_cuts)
    else:
        unit_bounds = index.to_chars(byte_bounds)
        char_cuts = sample_segment_starts(unit_bounds)
        byte_cuts = index.to_bytes(char_cuts)
    lengths = (
        np.diff(unit_bounds),
        *np.diff(char_cuts, axis=0),
        *np.diff(byte_cuts, axis=0),
    )
    return pa.StructArray.from_arrays(lengths, _CUT_FIELDS)


def _make_cut_udf(unit: str) -> Callable[..., Column]:
    @F.arrow_udf(", ".join(f"{name} long" for name in _CUT_FIELDS))
    def compute_cuts(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        return choose_cuts(
            texts, np.array([first_draws.to_numpy(), second_draws.to_numpy()]), unit
        )

    return compute_cuts


def _random_draw(draw_index: int) -> Column:
    digits = F.substring(
        "digest", draw_index * _HEX_DIGITS_PER_DRAW + 1, _HEX_DIGITS_PER_DRAW
    )
    return F.conv(digits, 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame, settings: Infilling = Infilling()
) -> DataFrame:
    """Split each text at two points and move the middle to the end, in one pass without a shuffle.

    Returns ``doc_id``, the number of ``units``, the output format ``form``, ``prefix_chars`` and
    ``middle_chars`` in code points, and the ``output`` text. A line includes its trailing line feed.
    Split points and formats are derived from the SHA-256 of the seed and id, so they are deterministic
    across reruns and duplicate rows. If the id is null, the text is hashed instead. Equal split points
    produce an empty middle.

    A text is left untransformed, with null lengths, if it is null or empty, contains a sentinel or is
    not sampled. Long texts are not truncated, and invalid UTF-8 bytes become replacement characters.
    Other columns are ignored, and empty input produces empty output.
    """
    text = F.col("text")
    sentinels = settings.sentinels
    texts = documents.select(
        "doc_id", F.make_valid_utf8(encode_utf8(text).cast("string")).alias("text")
    )
    hash_input = F.concat(
        F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), text)
    )
    form = (
        F.when(
            (text == "")
            | sentinels.occur_in(text)
            | (_random_draw(2) % 100 >= settings.percent),
            PLAIN,
        )
        .when(_random_draw(3) % 100 < settings.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    cuts = _make_cut_udf(settings.unit)(
        text.cast("binary"), _random_draw(0), _random_draw(1)
    )
    texts_with_cuts = texts.withColumn("digest", F.sha2(hash_input, 256)).withColumns(
        {"form": form, "cuts": cuts}
    )

    def build_segment(
        sentinel: str, offset: Column, length: Column | None = None
    ) -> list[Column]:
        return [
            F.lit(sentinel),
            F.substr(text.cast("binary"), offset + 1, length).cast("string"),
        ]

    prefix_bytes = F.col("cuts.prefix_bytes")
    middle_bytes = F.col("cuts.middle_bytes")
    prefix = build_segment(sentinels.prefix, F.lit(0), prefix_bytes)
    middle = build_segment(sentinels.middle, prefix_bytes, middle_bytes)
    suffix = build_segment(sentinels.suffix, prefix_bytes + middle_bytes)
    output = (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    applied_cuts = F.when(F.col("form") != PLAIN, F.col("cuts"))
    lengths = [
        applied_cuts[name].alias(name) for name in ("prefix_chars", "middle_chars")
    ]
    return texts_with_cuts.select(
        "doc_id", "cuts.units", "form", *lengths, output.alias("output")
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from ``fill_in_middle`` output, locating segments by sentinel only."""
    prefix_and_suffix = F.substring_index(output, sentinels.middle, 1)

    def extract(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(prefix_and_suffix, start_token, -1), end_token, 1
        )

    prefix = extract(sentinels.prefix, sentinels.suffix)
    suffix = extract(sentinels.suffix, sentinels.prefix)
    middle = F.substring_index(output, sentinels.middle, -1)
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))
