from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
from tillhouse.llm.simhash import SimHash, keep_one_of_each_group, cluster_fingerprints


def reference_groups(fingerprints):
    """Find connected components by brute force, linking fingerprints within Hamming distance 4."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                candidate
                for candidate in unvisited
                if (member ^ candidate).bit_count() <= 4
            }
            unvisited -= neighbors
            component += neighbors
        components.append(frozenset(component))
    return components


def test_splitting_oversized_buckets_preserves_connected_components(shuffling):
    rng = Random(0)

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(300):
        chain.append(flip_bits(chain[-1], 5 if step % 50 == 0 else 4))
    dense_cluster = [
        flip_bits(centre, rng.randint(2, 9), range(34, 64)) for _ in range(900)
    ]
    fingerprints = {*chain, *dense_cluster, *[rng.getrandbits(64) for _ in range(300)]}
    fingerprints_df = shuffling.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    actual = defaultdict(set)
    for row in cluster_fingerprints(fingerprints_df, SimHash(cell_size=64)).collect():
        actual[row.component].add(row.fingerprint % 2**64)
    assert set(map(frozenset, actual.values())) == {
        component for component in reference_groups(fingerprints) if len(component) > 1
    }
