"""BPE encoding and decoding with word ends, by contiguous rank arrays.

A short word is held as a list of part boundaries and a list of the merge
ranks of adjacent parts.  The smallest rank is found by scanning, its inner
boundary is deleted and the two neighbouring ranks are looked up anew, until no
pair can merge.  Both lists stay contiguous, so a scan costs less than keeping
a heap.  Merges never cross white space, so each task encodes a distinct word
once and keeps the result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from railpulse.llm.texts import kept_for_stage, map_texts

#: How token names mark the end of a word, and the one character that stands for it while merging.
WORD_END, END = "</w>", "\0"
#: Pieces up to so many bytes are merged by scanning.
SHORT = 128
NO_RANK = 1 << 30
#: White space as the tokenizer sees it; str.split() also splits at U+001C to U+001F.
SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
LATIN = regex.compile("[!-~\u00c0-\u024f]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Longer words are not kept, and a full cache starts anew, which bounds a worker's memory.
CACHED_CHARS, CACHED_WORDS = 64, 400_000


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_words(text: str) -> list[str]:
    return [word for word in SPACE.split(text) if word] if SEPARATORS.search(text) else text.split()


class WordCache(dict):
    """Results of a function of a word, each computed when it is first asked for."""

    def __init__(self, of_word: Callable[[str], object], most: int = CACHED_WORDS) -> None:
        super().__init__()
        self.of_word, self.most = of_word, most

    def __missing__(self, word: str) -> object:
        result = self.of_word(word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= self.most:
                self.clear()
            self[word] = result
        return result


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def marked(token: str) -> str:
    return token[:-len(WORD_END)] + END if token.endswith(WORD_END) else token


class WordBpe:
    """The vocabulary of a tokenizer file of this kind; encodes and decodes words."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        self.ids = {marked(token): i for token, i in model["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        names = {i: token for token, i in (model["vocab"] | self.special).items()}
        self.tokens = np.array([names.get(i) for i in range(max(names) + 1)], dtype=object)
        pairs = (tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"])
        self.ranks = {(marked(left), marked(right)): rank for rank, (left, right) in enumerate(pairs)}
        pattern = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.library = Tokenizer.from_str(definition)
        self.letters = byte_letters()
        self.cache = WordCache(self.encode_word, 2 * CACHED_WORDS)
        self.merged: dict[str, Sequence[int]] = {}

    def merge(self, piece: str) -> Sequence[int]:
        """The ids that merging leaves of one piece."""
        text, ranks_of = piece + END, self.ranks
        cuts = list(range(len(piece)))
        cuts.append(len(text))
        if len(piece) > SHORT:
            return [self.ids[part] for part in self.merge_long(text, cuts)]
        ranks = [ranks_of.get((text[i], text[i + 1]), NO_RANK) for i in range(len(piece) - 2)]
        if len(piece) > 1:
            ranks.append(ranks_of.get((text[-3], text[-2:]), NO_RANK))
        while ranks:
            least = min(ranks)
            if least == NO_RANK:
                break
            at = ranks.index(least)
            del cuts[at + 1], ranks[at]
            start, end = cuts[at], cuts[at + 1]
            merged = text[start:end]
            if at < len(ranks):
                ranks[at] = ranks_of.get((merged, text[end:cuts[at + 2]]), NO_RANK)
            if at:
                ranks[at - 1] = ranks_of.get((text[cuts[at - 1]:start], merged), NO_RANK)
        ids = tuple([self.ids[text[start:end]] for start, end in zip(cuts, cuts[1:])])
        if len(piece) <= CACHED_CHARS:
            self.merged[piece] = ids
        return ids

    def merge_long(self, text: str, cuts: list[int]) -> list[str]:
        """The same merges for a long piece, found through a heap instead of by scanning."""
        ends = dict(zip(cuts, cuts[1:]))
        starts = {end: start for start, end in ends.items()}
        heap: list[tuple[int, int, int, int]] = []

        def offer(start: int | None) -> None:
            middle = ends.get(start)
            end = ends.get(middle)
            if end is not None:
                rank = self.ranks.get((text[start:middle], text[middle:end]))
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for cut in cuts:
            offer(cut)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends.get(start) == middle and ends.get(middle) == end:
                del ends[middle], starts[middle]
                ends[start], starts[end] = end, start
                offer(start)
                offer(starts.get(start))
        return [text[start:end] for start, end in sorted(ends.items())]

    def encode_word(self, word: str) -> bytes:
        """The ids of text without white space, as unsigned 32-bit integers."""
        if len(self.merged) >= CACHED_WORDS:
            self.merged.clear()
        ids: list[int] = []
        for part in self.specials.split(word):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if LATIN.fullmatch(part):
                pieces = self.pieces.findall(part.lower())
                if not part.isascii():
                    pieces = ["".join([self.letters[byte] for byte in piece.encode()]) for piece in pieces]
            else:
                # which other characters are letters depends on the library's own Unicode tables
                part = self.library.normalizer.normalize_str(part)
                pieces = [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(part)]
            for piece in pieces:
                known = self.merged.get(piece)
                ids += self.merge(piece) if known is None else known
        return np.array(ids, np.uint32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.cache.__getitem__, split_words(text))), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by spaces: files of this kind define no decoder that would join words."""
        return " ".join(self.tokens[ids].tolist())


def loaded(definition: str) -> WordBpe:
    """One instance per worker process and stage, so that later tasks find the words of earlier ones."""
    return kept_for_stage(WordBpe, definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text, which travels to the executors with the tasks (about 2 MB)."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text and the text ``decoded`` from them.

    A NULL or empty text has no ids and decodes to an empty text; repeated rows
    give repeated rows.
    """
    definition = tokenizer_definition(path)

    def start():
        bpe = loaded(definition)

        def of_text(text: str) -> tuple:
            ids = bpe.encode(text)
            return ids.view(np.int32), bpe.decode(ids)
        return of_text

    return map_texts(docs, ["doc_id"], "ids array<int>, decoded string", start)


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document ``n_tokens`` and digests of its decimal ids and of its decoded text.

    The digests are taken where the text is encoded, so that ids and decoded
    texts need not leave the task.
    """
    definition = tokenizer_definition(path)

    def start():
        bpe = loaded(definition)
        decimal = np.array([str(i) for i in range(len(bpe.tokens))], dtype=object)

        def of_text(text: str) -> tuple:
            ids = bpe.encode(text)
            return (len(ids), hashlib.sha256(" ".join(decimal[ids].tolist()).encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return of_text

    return map_texts(docs, ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
