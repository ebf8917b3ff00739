"""Words encoded one by one give the ids that the tokenizer gives for the whole text."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tillfeed.llm.token_files import WordEncoder

#: Made-up texts with marks, apostrophes and control strings in odd places.
TEXTS = ["it's. don't, (x) a.b, x'. y's*** a''' rock'n'roll!?", "café. é. a1. a_b_ [a] z!?,", "a<|endoftext|>. <|endoftext|>", ""]


def test_marks_after_words():
    source = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer, encoder = Tokenizer.from_str(source), WordEncoder(source)
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(TEXTS)] == expected
