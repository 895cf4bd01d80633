import numpy as np

from tallyspark.llm.packing import SEQUENCE_COSTS, pack


def cost(lengths):
    return sum(SEQUENCE_COSTS[length] for length in lengths.tolist())


def best_fit_into_shortest(sizes):
    """Lengths if every new sequence is the shortest one that holds its first piece, found by trying all open ones."""
    rooms, lengths = [], []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting)[1]] -= size
        else:
            lengths.append(min(length for length in SEQUENCE_COSTS if length >= size))
            rooms.append(lengths[-1] - size)
    return np.array(lengths)


def test_longer_sequences_are_opened_where_they_save_padding():
    sizes = np.full(500, 600)
    placed, lengths = pack(sizes, SEQUENCE_COSTS)
    assert (np.bincount(placed, sizes) <= lengths).all()
    assert np.bincount(np.bincount(placed)).argmax() == 3 and (lengths == 2048).sum() >= 160
    assert cost(lengths) < 0.7 * cost(best_fit_into_shortest(sizes))


def test_sequences_shrink_to_their_contents():
    # 900 opens a sequence for itself and both pieces of 500, but these fit better into the two before
    sizes = np.array([1500, 1300, 900, 500, 500])
    placed, lengths = pack(sizes, SEQUENCE_COSTS)
    assert sorted(zip(np.bincount(placed, sizes).tolist(), lengths.tolist())) == [(900, 1024), (1800, 2048), (2000, 2048)]


def test_mixed_sizes_cost_no_more_than_in_the_shortest_sequences():
    chance = np.random.default_rng(1)
    for sizes in (chance.integers(0, 4097, 1500), chance.integers(1, 60, 3000), 700 + chance.integers(0, 300, 1500)):
        placed, lengths = pack(sizes, SEQUENCE_COSTS)
        held = np.bincount(placed, sizes, len(lengths))
        assert len(placed) == len(sizes) and (held <= lengths).all()
        shorter = np.array(sorted(SEQUENCE_COSTS))
        assert (lengths == shorter[np.searchsorted(shorter, held)]).all()
        assert cost(lengths) <= cost(best_fit_into_shortest(sizes))
