"""Fill-in-the-middle (FIM): move a span of each text to its end, to train a model on infilling.

Each text is split at two points, and the parts are written after markers as prefix, suffix, middle
(``psm``) or as suffix, prefix, middle (``spm``). All sampling is derived from a hash of the
document id, so task retries and reruns are deterministic. No shuffle is needed. Texts are never
decoded: they are split as bytes, and a ``CharacterIndex`` maps byte offsets to code points.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    when,
)

from skylattice.llm.arrays import to_byte_string_array
from skylattice.llm.characters import CharacterIndex
from skylattice.llm.corpus import unique_column_name
from skylattice.llm.words import block_slices, encode_texts

_SPLIT_FIELDS = {
    "text": "string",
    "n": "long",
    "prefix_chars": "long",
    "middle_chars": "long",
}


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and formatting fill-in-the-middle texts.

    Texts are split on ``unit`` boundaries: ``"line"`` (including its line feed) or ``"character"``.
    ``percent`` of the texts are rearranged, and ``spm_percent`` of those begin with the suffix.
    ``markers`` precede the prefix, suffix and middle. They must not be able to overlap, or a text
    ending in a partial marker would make its split points unrecoverable.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in ("line", "character"):
            raise ValueError(
                f"The unit must be 'line' or 'character', not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("Percentages must lie between 0 and 100")
        nested = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(f"The markers {self.markers} can overlap")


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Rewrite each ``text`` in fill-in-the-middle format and add columns describing the split.

    Adds ``n`` (the number of units), ``form``, and ``prefix_chars`` and ``middle_chars`` in code
    points. Both split points range from 0 to ``n`` units; if they are equal, the middle is empty.

    A text that is not sampled, is empty or contains a marker has the form ``plain``: it is left
    unchanged, and both lengths are null. A null text is treated as empty, and invalid UTF-8 becomes
    U+FFFD. Rows with the same ``doc_id``, including null, get the same random values. Each text is
    processed whole, using a few times its size in memory. Empty input gives empty output.
    """
    temp_col = unique_column_name(docs, "_cut")
    text = make_valid_utf8(coalesce("text", lit("")))
    first_hash, second_hash, sample_hash, order_hash = _seeded_hashes(config.seed)
    is_plain = (text == "") | (sample_hash % 100 >= config.percent)
    for marker in config.markers:
        is_plain |= text.contains(marker)
    form = (
        when(is_plain, "plain")
        .when(order_hash % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )

    @arrow_udf(", ".join(map(" ".join, _SPLIT_FIELDS.items())))
    def apply_fim(
        texts: pa.Array,
        forms: pa.Array,
        first_hashes: pa.Array,
        second_hashes: pa.Array,
    ) -> pa.Array:
        hashes = np.column_stack([first_hashes.to_numpy(), second_hashes.to_numpy()])
        blocks = (
            _cut(config, texts[rows], forms[rows], hashes[rows])
            for rows in block_slices(texts)
        )
        return pa.concat_arrays(list(blocks))

    fim_df = docs.withColumn("form", form).withColumn(
        temp_col, apply_fim(text, "form", first_hash, second_hash)
    )
    return fim_df.withColumns(
        {field: col(temp_col)[field] for field in _SPLIT_FIELDS}
    ).drop(temp_col)


def restored(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from ``fill_in_middle`` output by parsing its markers."""
    prefix_marker, suffix_marker, middle_marker = config.markers
    head, middle = (substring_index(output, middle_marker, side) for side in (1, -1))

    def split_head(first_marker: str, second_marker: str) -> tuple[Column, Column]:
        first, second = (substring_index(head, second_marker, side) for side in (1, -1))
        return substring_index(first, first_marker, -1), second

    psm = split_head(prefix_marker, suffix_marker)
    spm = split_head(suffix_marker, prefix_marker)
    return (
        when(form == "psm", concat(psm[0], middle, psm[1]))
        .when(form == "spm", concat(spm[1], middle, spm[0]))
        .otherwise(output)
    )


def _seeded_hashes(seed: int) -> list[Column]:
    """Return the first four 32-bit integers of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _cut(
    config: InfillingConfig, texts: pa.Array, forms: pa.Array, hashes: np.ndarray
) -> pa.StructArray:
    buffer, offsets = encode_texts(texts)
    data = np.frombuffer(buffer, np.uint8)
    index = CharacterIndex(data)
    if config.unit == "line":
        unit_counts, split_points = _line_cuts(data, offsets, hashes)
    else:
        unit_counts, split_points = _character_cuts(index, offsets, hashes)
    starts = np.column_stack([offsets[:-1], np.sort(split_points, axis=1)])
    lengths = np.diff(index.to_characters(starts), axis=1)

    segments = to_byte_string_array(
        np.append(starts.ravel(), offsets[-1]), data, pa.string()
    )
    prefix, middle, suffix = (segments[i::3] for i in range(3))
    prefix_marker, suffix_marker, middle_marker = config.markers
    is_plain = pc.equal(forms, "plain")
    is_spm = pc.equal(forms, "spm")
    rearranged = pc.binary_join_element_wise(
        pc.if_else(is_spm, suffix_marker, prefix_marker),
        pc.if_else(is_spm, suffix, prefix),
        pc.if_else(is_spm, prefix_marker, suffix_marker),
        pc.if_else(is_spm, prefix, suffix),
        middle_marker,
        middle,
        "",
    )
    output = pc.if_else(is_plain, texts.cast(pa.string()), rearranged)
    length_arrays = (
        pc.if_else(is_plain, None, pa.array(length)) for length in lengths.T
    )
    return pa.StructArray.from_arrays(
        [output, pa.array(unit_counts), *length_arrays], list(_SPLIT_FIELDS)
    )


def _line_cuts(
    data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's line count and the byte offsets of its sampled split points."""
    is_boundary = np.append(False, data == ord("\n"))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    line_counts, split_points = _sample_cut_points(
        np.searchsorted(boundaries, offsets), hashes
    )
    return line_counts, boundaries[split_points]


def _character_cuts(
    index: CharacterIndex, offsets: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code point count and the byte offsets of its sampled split points."""
    char_counts, split_points = _sample_cut_points(index.to_characters(offsets), hashes)
    return char_counts, index.to_bytes(split_points)


def _sample_cut_points(
    unit_offsets: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unit_counts = np.diff(unit_offsets)
    return unit_counts, unit_offsets[:-1, None] + hashes % (unit_counts[:, None] + 1)
