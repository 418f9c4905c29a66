"""What a Python worker keeps between tasks.  The vocabulary and the text are made up."""

import weakref
from types import SimpleNamespace

import pandas as pd

from postpulse.llm import bpe, near_dedup


class OneTask:
    """Runs a function over one batch in this process, as a worker runs a task."""

    def select(self, *columns):
        return self

    def mapInPandas(self, function, schema):
        return pd.concat(function(iter([pd.DataFrame({"doc_id": [1], "text": ["one two three"]})])))


def test_encoder_tables_stay_for_the_next_batch_and_go_before_near_duplicates():
    tokenizer = bpe.Tokenizer.__new__(bpe.Tokenizer)
    tokenizer.key, tokenizer.shared = -1, SimpleNamespace(value={bytes([n]): n for n in range(256)})
    codec = weakref.ref(tokenizer.codec())
    assert codec() is not None and tokenizer.codec() is codec()
    assert near_dedup.sketches(OneTask())["n_shingles"].tolist() == [1]
    assert codec() is None
