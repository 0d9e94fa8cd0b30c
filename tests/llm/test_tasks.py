from collections import Counter

import numpy as np

from tests.llm.support import documents
from winledger.llm.tasks import count_keys


def test_key_counts_are_exact_across_batches_and_partial_aggregates(spark):
    def generate_keys(texts):
        """Parse each text as a count and generate that many keys, a third of which are the same hot key."""
        positions = np.concatenate([np.arange(int(text or 0)) for text in texts])
        return np.where(positions % 3 == 0, -1, positions % 1001)

    sizes = ["3300000", None, "", "70000", "1"]
    counts_df = count_keys(documents(spark, enumerate(sizes)), generate_keys)
    assert sorted(counts_df.collect()) == sorted(
        Counter(generate_keys(sizes).tolist()).items()
    )
