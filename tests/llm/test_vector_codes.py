"""Vector codes against plain rounds over all distances, on rows made up here."""

import numpy as np
import pytest

from shoplake.llm import vector_codes


def plain(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of integer vectors in the order of their ids."""
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([np.square(x[:, p, None] - books[p][None]).sum(2).argmin(1) for p in range(parts)], axis=1)

    for _ in range(rounds):
        code = nearest()
        for p in range(parts):
            for e in set(code[:, p]):
                books[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    code = nearest()
    return code, sum(np.square(x[:, p] - books[p][code[:, p]]).sum(1) for p in range(parts)), books


@pytest.mark.parametrize("entries, step", [(16, 0.001), (5, 0.25)])  # a coarse step makes many ties
def test_codes_equal_plain_rounds(spark, entries, step):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (12, 8))
    x = np.round((centres[rng.integers(0, 12, 600)] + rng.normal(0, 0.3, (600, 8))) / step) * step
    x[50:80] = x[3]
    order = rng.permutation(600)
    rows = spark.createDataFrame([(int(i), x[i].tolist(), int(i) % 3) for i in order], "id bigint, v array<double>, x int")
    codes, books = vector_codes.compress(rows.coalesce(2), id_col="id", vector_col="v", carry=("x",), parts=4, entries=entries, rounds=4)
    code, error, want = plain(np.floor(x * 4096).astype(np.int64), 4, entries, 4)
    got = {r.id: (r.x, r.code, r.error) for r in codes.collect()}
    assert got == {i: (i % 3, code[i].tolist(), error[i]) for i in range(600)} and (books == want).all()


def test_vectors_that_are_not_whole_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], None, [], [None, 1.0], [nan, 1.0], [1.0, -inf], [1.0, 2.0], [-0.0001, 0.5]]
    rows = spark.createDataFrame([(i if i else None, v) for i, v in enumerate(vectors)] + [(6, vectors[6])], "vec_id int, embedding array<float>")
    codes, books = vector_codes.compress(rows, parts=2)
    got = codes.collect()
    assert sorted(r.id or 0 for r in got) == [0, 6, 6, 7] and all(r.error == 0 for r in got)
    assert books[0, :, 0].tolist() == [4096, 4096, -1, 4096]  # by id, the one without an id last


def test_empty_uneven_and_huge_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id int, embedding array<float>")
    codes, books = vector_codes.compress(rows.where("vec_id > 2"))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="1 to 2 components"):
        vector_codes.compress(rows, parts=1)
    with pytest.raises(Exception, match="must lie within"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30])], "vec_id int, embedding array<float>"), parts=1)
