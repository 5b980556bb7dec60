"""Parts of products that share nothing, against a plain search."""

import pytest

from sparkfold.plans import product_schemes as schemes
from sparkfold.plans.matrices import pair_cells


def parts_of(a, b):
    """Follow shared rows, inner indexes and columns one by one."""
    near = {}
    for x, y in [(("r", i), ("j", j)) for i, j in a] + [(("j", j), ("c", k)) for j, k in b]:
        near.setdefault(x, set()).add(y)
        near.setdefault(y, set()).add(x)
    seen = set()
    for start in near:
        part, queue = set(), [start]
        while queue:
            node = queue.pop()
            if node not in seen:
                seen.add(node)
                part.add(node)
                queue += near[node]
        if part:
            inner = {at for kind, at in part if kind == "j"}
            in_a, in_b = [j for _, j in a if j in inner], [j for j, _ in b if j in inner]
            yield (min(inner), sum(kind == "r" for kind, _ in part), len(inner), sum(kind == "c" for kind, _ in part),
                   len(in_a), len(in_b), sum(in_a.count(j) * in_b.count(j) for j in inner))


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_independent_products(spark, folder, request):
    root = request.getfixturevalue(folder)
    got, want = {}, {}
    for row in schemes.independent_products(spark, root).collect():
        got.setdefault(row.pair_id, []).append(tuple(row)[1:])
    pc = pair_cells(spark, root)
    cells = [{}, {}]
    for side, table in zip(cells, (pc.a, pc.b)):
        for row in table.collect():
            side.setdefault(row.pair_id, []).append((row.row, row.col))
    small = [pair for pair in {*cells[0], *cells[1]} if len(cells[0].get(pair, [])) + len(cells[1].get(pair, [])) < 4000]
    assert small and set(got) == {*cells[0], *cells[1]}
    for pair in small:
        assert sorted(got[pair]) == sorted(parts_of(cells[0].get(pair, []), cells[1].get(pair, [])))
