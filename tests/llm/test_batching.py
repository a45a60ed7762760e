"""The result for a text must not depend on the other texts in its batch.

Batch boundaries can change on a different cluster or when a lost task is retried.
"""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from dewline.llm.minhash import TensoredMinHash
from dewline.llm.quality import WordProfile, quality_features
from dewline.llm.toxicity import toxicity_features

TOKENS = st.sampled_from(
    ["a", "b", "Word.", "WORDS!!", "wordy", "é", "😀", "7", "#", "\n", ""]
)
TEXTS = st.none() | st.lists(TOKENS, max_size=14).map(" ".join)


def quality_measures(texts):
    return pa.table(WordProfile(texts).measures())


def quality_rows(texts):
    return quality_features(texts).to_arrow()


def toxicity_rows(texts):
    return toxicity_features(texts).to_arrow()


def sketches(texts):
    return pa.table(TensoredMinHash().sketch(texts))


@pytest.mark.parametrize(
    "compute", [quality_measures, quality_rows, toxicity_rows, sketches]
)
@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["a a a", "a a a"])
@example(["a b 7 a b", "#"])
def test_results_are_independent_of_batching(compute, texts):
    unbatched = [
        compute(pa.array([text], pa.string())).to_pylist()[0] for text in texts
    ]
    assert compute(pa.array(texts, pa.string())).to_pylist() == unbatched
