"""Token ids by words against the tokenizer's own for whole texts."""

import random

import pyarrow as pa

from barsmith.llm.tokens import END_ID, WordEncoder, default_tokenizer_file


def same_ids(texts):
    encoder = WordEncoder(default_tokenizer_file())
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    flat, sizes = encoder.encode(pa.array(texts))
    assert sizes.tolist() == [len(one.ids) + 1 for one in whole]
    assert flat.tolist() == [i for one in whole for i in [*one.ids, END_ID]]


def test_every_code_point_before_and_after_punctuation():
    signs = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    same_ids([f"x{sign}, {sign}.y a;{sign}" for sign in signs])


def test_random_strings():
    draw = random.Random(7)
    letters = "aIİΣςßéé़डज़য়̇ǅ가가ﬁ'.,;:!?%$&*#)12 \t　\x1c日"
    same_ids(["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(20_000)] + ["TÜRKİYE BİRİNCİSİ, ok"])
