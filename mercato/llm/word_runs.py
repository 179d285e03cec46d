"""Words of whole texts: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: For each byte: itself if it belongs to a word (A-Z in lower case), else a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def numbered_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts as numbers, how many each text has, and the words by number.

    Null texts have none. The list of words may also hold an empty one, which no text has.
    """
    plain = [t.encode("utf-8", "surrogatepass").translate(WORD_BYTES).strip() if t else b"" for t in texts]
    split = pc.ascii_split_whitespace(pa.array(plain, pa.binary()).view(pa.string()))
    sizes, filled = np.diff(split.offsets.to_numpy()).astype(np.int64), np.array([len(t) > 0 for t in plain], bool)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()[np.repeat(filled, sizes)]
    return codes.astype(np.int64), np.where(filled, sizes, 0), coded.dictionary
