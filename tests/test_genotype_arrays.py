"""Genotypes of whole lines, read as arrays. All lines are made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from allelesieve.functions import genotype_arrays as GA


def test_carriers_of_alt():
    found = GA.carriers_of_alt(pa.array(["0/0\t1|1\t.", None, "1\t\t./1\t10/0", ""])).to_pylist()
    assert found == [{"called": 2, "copies": 2, "cells": [1]}, {"called": 0, "copies": 0, "cells": []},
                     {"called": 3, "copies": 2, "cells": [0, 2]}, {"called": 0, "copies": 0, "cells": []}]


def test_cells_of_alt():
    lines = ["1/2:3,4,5:9\t./2:3,4\t:7\t10|2:.", None, "0/1:1,2"]
    cut = GA.cells_of_alt(pa.array(lines), pa.array(["GT:R:.", "GT", "GT:R"]), pa.array([2, 1, 1]), pa.array([2, 1, 1]))
    assert cut.to_pylist() == ["0/1:3,5:9\t./1:3,4\t:7\t0|1:.", None, "0/1:1,2"]


def test_lists_over_genotypes():
    cut = GA.cells_of_alt(pa.array(["0,1,2,3,4,5\t0,1,2", "7,8"]), pa.array(["G", "A"]), pa.array([2, 2]), pa.array([2, 2]))
    assert cut.to_pylist() == ["0,3,5\t0,2", "8"]


def test_dosages_follow_the_people():
    places = pa.array([[1, 0, None], [0, 1, 2]], pa.list_(pa.int32()))
    assert GA.dosage_texts(pa.array(["0/2\t2|2", "1/2\t2"]), pa.array(["2", "1"]), places).to_pylist() == ["213", "133"]


def test_split_lines_as_lists():
    assert GA.gts_of_alt(pa.array(["1/2\t./2", "\t2"]), pa.array([2, 1], pa.int32())).to_pylist() == [["0/1", "./1"], ["", "0"]]
    depths = GA.depths_of_alt(pa.array(["0/1:3,.,5\t.\t0/0:7", "0/1:3"]), pa.array([1, -1], pa.int32()), pa.array([2, 1], pa.int32()))
    assert depths.to_pylist() == [[[3, 5], [], [7, 0]], [[]]]
