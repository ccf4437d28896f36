"""Brute-force reference implementations of the corpus operators. Documents are ``(id, text)`` pairs."""

from __future__ import annotations

import base64
import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm.tokenizer_files import tokenizer_path

Documents = Sequence[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def label_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    labels: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in labels else [root_id]
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in labels
                    and ((fingerprint ^ other_fingerprint) % 2**64).bit_count()
                    <= max_distance
                ):
                    labels[other_id] = root_id
                    frontier.append(other_id)
    return labels


def simhash_groups(docs: Documents) -> list[tuple]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in docs}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in label_connected_components(fingerprints).items()
    ]


def repeated_bytes(docs: Documents, length: int) -> dict[int, set[int]]:
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in docs}

    def hash_windows(data: bytes) -> list[int]:
        return [
            xxhash.xxh3_128_intdigest(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]

    window_hashes = {doc_id: hash_windows(data) for doc_id, data in doc_bytes.items()}
    counts = Counter(digest for hashes in window_hashes.values() for digest in hashes)
    start_spans = {
        doc_id: positions_to_spans(
            pos for pos, digest in enumerate(hashes) if counts[digest] > 1
        )
        for doc_id, hashes in window_hashes.items()
    }
    return {
        doc_id: {pos for start, end in spans for pos in range(start, end + length - 1)}
        for doc_id, spans in start_spans.items()
    }


def repeated_byte_removal(docs: Documents) -> list[tuple]:
    removed_by_doc = repeated_bytes(docs, 200)
    rows = []
    for doc_id, text in docs:
        data, removed_positions = (text or "").encode(), removed_by_doc[doc_id]
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        rows.append(
            (
                doc_id,
                len(data),
                len(removed_positions),
                len(positions_to_spans(removed_positions)),
                sha256(deduped_bytes),
            )
        )
    return rows


def repeated_words(docs: Documents, length: int) -> dict[int, set[int]]:
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted(docs):
        tokens, removed_by_doc[doc_id] = words(text), set()
        for start in range(len(tokens) - length + 1):
            window = " ".join(tokens[start : start + length])
            if window in seen:
                removed_by_doc[doc_id].update(range(start, start + length))
            seen.add(window)
    return removed_by_doc


def sentencepiece_round_trip(docs: Documents) -> list[tuple]:
    processor = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    encoded = ((doc_id, processor.encode(text or "")) for doc_id, text in docs)
    return [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids) or ""),
        )
        for doc_id, ids in encoded
    ]


def warc_round_trip(pages: Sequence[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, page in sorted(pages):
        payload = (page or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                *(("response", None) if first_id == page_id else ("revisit", first_id)),
                True,
            )
        )
    return rows


def page_main_texts(pages: Sequence[tuple]) -> list[tuple]:
    """Extract each page's main text. Only correct when the main content is exactly the ``article`` element."""
    rows = []
    for page_id, url, page in pages:
        article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        rows.append((page_id, url, text, len(text)))
    return rows


@cache
def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_pieces(
    docs: Documents, capacity: int = 4096, tokenizer: str = "word_bpe_49k.json"
) -> list[tuple]:
    """Tokenize and split documents into ``(id, piece, start, length, ids)`` rows, with token IDs encoded as bytes."""
    rows = []
    for doc_id, text in docs:
        ids = [
            *load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            rows.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    b"".join(token.to_bytes(4, "little") for token in piece),
                )
            )
    return rows


def best_fit_loads(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted bin loads produced by best-fit decreasing packing."""
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def sequence_loads(placements: Iterable[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` rows, asserting pieces are contiguous."""
    loads = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())
