"""License notices in text, found by how well known notices help to compress them."""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.hashing import text_chunks

# One usual notice per license, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
}
LEAST_REDUCTION = 0.3
# Words that notices share; all others tell licenses apart.
_FRAME = {"a", "and", "code", "content", "file", "is", "license", "licence", "licensed", "of", "project", "released",
          "software", "terms", "text", "the", "this", "under", "version", "work"}
_MARK = re.compile(r"licen[sc]e|copyright|released under", re.I)
_TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def candidate_blocks(text: str, reach: int = 120) -> list[tuple[int, int]]:
    """Spans around licensing words, within their line; spans that meet are one."""
    out: list[tuple[int, int]] = []
    for m in _MARK.finditer(text):
        line = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.end())
        start = max(line[0], m.start() - reach)
        end = min(len(text) if line[1] < 0 else line[1], m.end() + reach)
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], end
        else:
            out.append((start, end))
    return out


class NoticeMatcher:
    """Compresses a block with each notice as dictionary and compares wordings."""

    def __init__(self, notices: dict[str, str]):
        import zstandard as z
        self.plain = z.ZstdCompressor(level=19, write_content_size=False)
        self.terms = {name: _TERM.findall(text.lower()) for name, text in notices.items()}
        self.telling = {t for terms in self.terms.values() for t in terms} - _FRAME
        self.with_notice = {}
        for name, text in notices.items():
            known = z.ZstdCompressionDict((text * (1 + 16 // max(1, len(text)))).encode(), dict_type=z.DICT_TYPE_RAWCONTENT)
            self.with_notice[name] = z.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_dict_id=False)

    def match(self, block: str, least: float):
        """``name, reduction, missing, added`` of the best notice whose wording agrees, or None.

        Notices are tried from the largest reduction down. Words that differ from the notice
        are listed; a missing or added word that tells licenses apart rules the notice out.
        """
        raw = block.encode("utf-8", "replace")
        alone = len(self.plain.compress(raw))
        ranked = sorted(((1 - len(c.compress(raw)) / alone, name) for name, c in self.with_notice.items()), reverse=True)
        terms = _TERM.findall(block.lower())
        for reduction, name in ranked:
            if reduction < least:
                return None
            known = self.terms[name]
            steps = SequenceMatcher(None, known, terms, autojunk=False).get_opcodes()
            missing = [t for op, a, b, _, _ in steps if op != "equal" for t in known[a:b]]
            added = [t for op, _, _, a, b in steps if op != "equal" for t in terms[a:b]]
            if not (set(missing) - _FRAME or set(added) & self.telling):
                return name, reduction, missing, added
        return None


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, least_reduction: float = LEAST_REDUCTION) -> DataFrame:
    """``doc_id, license, start, end, reduction, missing, added``: a row per notice in ``docs``.

    ``reduction`` is the share of the block's compressed size that the notice saves; spans
    count characters, the end exclusive. Null and empty texts, and texts without licensing
    words, give no row; repeated rows give theirs again.
    """
    def run(batches):
        matcher = NoticeMatcher(notices)
        known: dict[str, tuple | None] = {}
        for batch in batches:
            out = []
            ids = batch.column(0)
            for chunk in text_chunks(batch.column(1)):
                for i in range(len(chunk)):
                    text = chunk.text(i)
                    for start, end in candidate_blocks(text):
                        block = text[start:end]
                        if block not in known:
                            if len(known) > 10_000:
                                known.clear()
                            known[block] = matcher.match(block, least_reduction)
                        if known[block]:
                            name, reduction, missing, added = known[block]
                            out.append((ids[chunk.first + i].as_py(), name, start, end, reduction, missing, added))
            columns = list(zip(*out)) or [[]] * 7
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "license", "start", "end", "reduction", "missing", "added"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, license string, start long, end long, reduction double, missing array<string>, added array<string>")
