"""Fast byte-pair merging, for many short texts in one call, of the plain texts of a ``tokenizers`` file."""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken

#: Ends a text in a batch; ends a word where the vocabulary marks word ends.  Neither is a plain byte.
STOP, WORD_END = "\x01", "\0"

#: Plain texts hold these bytes only: printable ASCII without "<" (special tokens begin with it), white
#: space, and the Latin-1 letters.  For them lower-casing is letter by letter and no composition is needed.
PLAIN = np.zeros(256, bool)
PLAIN[[*range(0x20, 0x7F), *range(0x09, 0x0E), *range(0x80, 0xC0), 0xC3]] = True
PLAIN[ord("<")] = False

#: How byte-level BPE cuts text into words; a text's end is also where STOP follows.
BYTE_LEVEL = rf"{STOP}|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}{STOP}]+|\s+(?![^\s{STOP}])|\s+"


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PlainMerges:
    """Gives plain texts the ids that the tokenizer file gives them, several times as fast.

    ``supported`` is False for files of another layout than byte-level BPE with or without word ends.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, cutter, suffix = spec["model"], spec["pre_tokenizer"] or {}, spec["model"].get("end_of_word_suffix")
        steps = cutter.get("pretokenizers", [])
        cases = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        whole = cutter.get("type") == "ByteLevel" and cutter["use_regex"] and not cutter["add_prefix_space"] and not spec["normalizer"]
        words = ([s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
                 and cases == ["NFC", "Replace", "Lowercase"])
        self.supported = model["type"] == "BPE" and (whole and not suffix or words and bool(suffix))
        if not self.supported:
            return
        letters, special = _bytes_of_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in special:
                end = bool(suffix) and token.endswith(suffix)
                body = bytes(letters[c] for c in (token[:-len(suffix)] if end else token))
                ranks[body + WORD_END.encode() * end] = i
        self._word = regex.compile(f"(?:{steps[0]['pattern']['Regex']})(?<!{STOP})".replace(r"[^\s", rf"[^{STOP}\s")) if words else None
        pattern = rf"{STOP}|[^\s{STOP}{WORD_END}]+{WORD_END}" if words else BYTE_LEVEL
        self._bpe = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._stop = ranks[STOP.encode()]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many of them each text has."""
        joined = (STOP.encode().join(texts) + STOP.encode()).decode()
        if self._word:
            joined = self._word.sub(rf"\g<0>{WORD_END}", joined.lower())
        ids = self._bpe.encode_to_numpy(joined)
        stops = np.flatnonzero(ids == self._stop)
        return np.delete(ids, stops), np.diff(stops, prepend=-1) - 1
