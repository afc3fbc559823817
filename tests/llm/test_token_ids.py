"""Words whose ids are known are not merged again, and texts keep the ids of whole encoding."""

import os

import numpy as np
import pytest

from twinsync.llm.token_ids import WordCachedEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_letters_are_merged_once(name, monkeypatch):
    encoder = WordCachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    merged, merge = [], encoder._merged
    monkeypatch.setattr(encoder, "_merged", lambda spelled: merged.append(spelled) or merge(spelled))
    text = "so wording, wording. wording Wörter, Wörter. end"  # made up for the test
    whole = np.array(encoder._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encoder.encode([text]) == [whole]
    encoder.forget()
    assert encoder.encode([text]) == [whole]
    assert sum("wording" in spelled for spelled in merged) == 1
