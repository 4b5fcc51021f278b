"""Packed binary files: round trips, exact layout, and files that contradict their manifest."""

from __future__ import annotations

import json
import os
import struct

import pytest
from pyspark.sql import functions as F

from quarry.plans import graph
from quarry.sources import packed
from quarry.sources.packed import PackedFile, read_packed_graph, write_packed_graph
from tests.conftest import assert_same, sf_dir


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_link_graph_round_trip(spark, scale):
    assert_same(graph.packed_graph_round_trip(spark, sf_dir(scale)), graph.PACKED_GRAPH_ROUND_TRIP_SQL, sf_dir(scale))


def test_layout_and_manifest(spark, tmp_path):
    links = spark.createDataFrame([(3, 1), (3, 1), (0, 0), (3, 5)], "src long, dst long").repartition(3)
    manifest = write_packed_graph(links, str(tmp_path / "graph"))
    told = json.load(open(manifest))
    assert told == {"edge_path": "edges.bin", "index_path": "degrees.bin", "node_count": 6, "edge_count": 4, "max_node": 5}
    folder = os.path.dirname(manifest)
    assert sorted(os.listdir(folder)) == ["degrees.bin", "edges.bin", "graph.json"]
    data = open(os.path.join(folder, "edges.bin"), "rb").read()
    assert sorted(struct.iter_unpack("<ii", data)) == [(0, 0), (3, 1), (3, 1), (3, 5)]
    data = open(os.path.join(folder, "degrees.bin"), "rb").read()
    assert list(struct.iter_unpack("<qq", data)) == [(0, 1), (1, 0), (2, 0), (3, 3), (4, 0), (5, 0)]
    os.rename(folder, tmp_path / "moved")
    edges, degrees = read_packed_graph(spark, str(tmp_path / "moved" / "graph.json"))
    assert edges.count() == 4 and degrees.agg(F.sum("out_degree")).first()[0] == 4


@pytest.mark.parametrize("more", [b"\0" * 8, b"\0"])
def test_wrong_length_fails(spark, tmp_path, more):
    manifest = write_packed_graph(spark.createDataFrame([(1, 2)], "src long, dst long"), str(tmp_path / "graph"))
    with open(os.path.join(os.path.dirname(manifest), "edges.bin"), "ab") as file:
        file.write(more)
    with pytest.raises(Exception, match="records of 8"):
        read_packed_graph(spark, manifest)[0].count()


@pytest.mark.parametrize("node", [-1, 2**31])
def test_ids_that_do_not_fit_fail(spark, tmp_path, node):
    with pytest.raises(Exception, match="is no node id"):
        write_packed_graph(spark.createDataFrame([(1, node)], "src long, dst long"), str(tmp_path / "graph"))
    assert not any(name.endswith((".bin", ".json")) for _, _, names in os.walk(tmp_path) for name in names)


def test_empty_graph(spark, tmp_path):
    edges, degrees = read_packed_graph(spark, write_packed_graph(spark.createDataFrame([], "src long, dst long"), str(tmp_path / "graph")))
    assert edges.count() == degrees.count() == 0


def test_any_fixed_width_columns_in_many_ranges(spark, tmp_path, monkeypatch):
    spark.dataSource.register(PackedFile)
    rows = spark.range(1000).selectExpr("cast(id as smallint) a", "id / 7 b", "cast(id as float) c")
    path = str(tmp_path / "rows.bin")
    rows.write.format("packed").mode("append").save(path)
    assert os.path.getsize(path) == 14_000
    got = spark.read.format("packed").schema(rows.schema).load(path)
    assert sorted(got.collect()) == sorted(rows.collect())
    reader = packed.PackedReader(path, packed.record_type(rows.schema), None)
    monkeypatch.setattr(packed, "RANGE_BYTES", 1000)
    parts = reader.partitions()
    assert len(parts) == 15 and sum(b.num_rows for p in parts for b in reader.read(p)) == 1000
