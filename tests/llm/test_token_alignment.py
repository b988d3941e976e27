"""Links between the tokens of two tokenizers, against a plain walk over both.  All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from stockflow.llm import token_alignment


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijé", k=rng.randint(1, 9))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(40)]
    odd = ["", None, " ", "a▁b", "  two  \n\n\tblanks ", "<|endoftext|> <s> </s>", "naïve 🙂 ﬁ 漢字", "x" * 5000, texts[0], texts[0]]
    return [*enumerate(texts), *((100 + i, t) for i, t in enumerate(odd)), (7, texts[3]), (None, texts[4])]


def _plain(texts: list, vocabulary: str, model: bytes) -> list[tuple]:
    first, second = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens, first.decoder = True, decoders.ByteLevel()
    described = []
    for doc, text in texts:
        links, groups, sizes = [], [], (0, 0)
        whole = f" {text}".encode()
        found = first.encode(f" {text}", add_special_tokens=False) if text else None
        pieces = second.encode(text) if text else []
        # Each byte with the token of either side that it lies in.
        of_a = [i for i, t in enumerate(found.tokens) for _ in t] if text else []
        names = [second.id_to_piece(i) for i in pieces]
        spelt = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(pieces, names, strict=True)]
        of_b = [i for i, s in enumerate(spelt) for _ in s]
        if text and b"".join(spelt) == whole:
            pairs = list(dict.fromkeys(zip(of_a, of_b, strict=True)))
            links, sizes = [(found.ids[a], pieces[b]) for a, b in pairs], (len(found.ids), len(pieces))
            a_of, b_of = [], []
            for k, (a, b) in enumerate(pairs):
                a_of += [found.ids[a]] if not k or a != pairs[k - 1][0] else []
                b_of += [pieces[b]] if not k or b != pairs[k - 1][1] else []
                if k + 1 == len(pairs) or (pairs[k + 1][0] != a and pairs[k + 1][1] != b):
                    groups.append("|".join(",".join(map(str, x)) for x in (a_of, b_of)))
                    a_of, b_of = [], []
        described.append((doc, sizes, groups, links))
    counts = Counter(pair for *_, links in described for pair in set(links))
    most: dict[int, int] = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    return [
        (d or 0, *sizes, len(g), len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), sha256(";".join(g).encode()).hexdigest() if g else "")
        for d, sizes, g, links in described
    ]


@pytest.mark.parametrize("frequent", [1_000_000, 50])
def test_links_match_a_plain_walk(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 1000)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    # The last columns have names that the alignment uses itself.
    docs = spark.createDataFrame([(*t, 1, "x") for t in _texts()], "doc_id long, text string, slice long, pair string")
    got = token_alignment.align_tokenizers(docs, vocabulary, model).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in got) == sorted(_plain(_texts(), vocabulary, model))
    assert token_alignment.align_tokenizers(docs.limit(0), vocabulary, model).count() == 0
