"""Stage 1 routing on hand-built sample shapes.

Each sample below is one documented case; the expected category counts are
stated next to it.  Rows include the odd kinds seen in real listings: a
repeated row, a hidden file, an empty folder and names that differ only in case.
"""

from __future__ import annotations

import datetime as dt

import pytest

from labsort.operators import outcomes, routing

INBOX = "/srv/seqdata/inbox"
T = dt.datetime(2026, 1, 2, 3, 4, 5)

# sample -> (files below the sample folder, expected (bam, var, sequence, qc), normal?)
SHAPES = {
    "S0-b": (["~.bam", "~.bam.bai", "~_filtered.csv", "~_raw.csv", "~.ab1", "~.final_consensus.fasta",
              "~_coverage.png", "~_frequency_wave.html", "notes.txt"], (2, 2, 2, 2)),
    "S1-a": (["~.ab1", "~.bam", "reference_analysis/~.ref.sorted.bam", "reference_analysis/~.ref.sorted.bam.bai",
              "reference_analysis/~.ref.evaluated_filtered.csv", "reference_analysis/~.ref.evaluated_raw.csv",
              "reference_analysis/~.ref.ab1", "reference_analysis/~.ref.fasta",
              "reference_analysis/~.ref.coverage.png", "reference_analysis/~.ref.frequency_wave.html"], (2, 2, 2, 2)),
    "S2-h": (["~.final_consensus.fasta", "~.hap1.fasta", "~.hap2.fasta", "~.all_consensus.fasta",
              "~.best_consensus.fasta"], (0, 0, 3, 0)),
    "S3-n": (["~.ab1", "reference_analysis/~.ref.pLann.html", "reference_analysis/~.ref.fasta"], (0, 0, 1, 1)),
    "S4-i": (["~.assembly.fasta", "~.insertseq.fasta", "~.hap1.fasta"], (0, 0, 1, 0)),
    "S5-g": (["~.bam", "reference_analysis/~.ref.bam", "reference_analysis/~.ref.ab1"], (0, 0, 0, 0)),
    "S6-e": ([], (0, 0, 0, 0)),
    "S7-m": (["notes.txt", "~.png", "~xraw.csv", ".bam", "~.small.fasta"], (0, 0, 0, 0)),
    "S8-p": (["~.bam", "Bam/extra.bam", "deep/QC/~_coverage.png", "bam/~.low.bam"], (2, 0, 0, 0)),
    "S9-c": (["a/~.bam", "b/~.bam", "~.BAI"], (2, 0, 0, 0)),
    "S10-x": (["~.ab1", "Reference_Analysis/~.ref.bam"], (1, 0, 1, 0)),
    "S11-w": (["_~_raw_filtered.csv", ".~.bam", "~.plann.htm", "~.ab1"], (1, 1, 1, 1)),
}


def inventory_rows(batch: str = "B1"):
    rows = [(INBOX, batch, batch, True, 4096, T), (INBOX, f"{batch}/results", "results", True, 4096, T),
            # an empty 07_results next to results: results wins
            (INBOX, f"{batch}/07_results", "07_results", True, 4096, T),
            (INBOX, f"{batch}/results/loose.txt", "loose.txt", False, 3, T)]
    for sample, (files, _) in SHAPES.items():
        base = f"{batch}/results/{sample}"
        rows.append((INBOX, base, sample, True, 4096, T))
        folders = set()
        for f in files:
            rel = f.replace("~", sample)
            parts = rel.split("/")
            for i in range(1, len(parts)):
                folders.add("/".join(parts[:i]))
            rows.append((INBOX, f"{base}/{rel}", parts[-1], False, 10, T))
        for folder in sorted(folders):
            rows.append((INBOX, f"{base}/{folder}", folder.split("/")[-1], True, 4096, T))
    rows.append(rows[-1])  # the listing repeats a row
    rows.append((INBOX, f"{batch}/results/S6-e/.DS_Store", ".DS_Store", False, None, None))
    return rows


@pytest.fixture(scope="module")
def routed(spark):
    inv = spark.createDataFrame(inventory_rows(), "root STRING, path STRING, name STRING, is_dir BOOLEAN, "
                                                  "size BIGINT, mtime TIMESTAMP")
    entries = routing.locate_samples(inv)
    profiles = routing.profile_samples(entries)
    return entries, profiles, routing.route_files(entries, profiles)


def test_category_counts_per_shape(routed):
    _, _, r = routed
    counts = {}
    for row in r.collect():
        counts.setdefault(row.sample, [0, 0, 0, 0])["Bam Var Sequence QC".split().index(row.category)] += 1
    for sample, (_, expected) in SHAPES.items():
        assert tuple(counts.get(sample, [0, 0, 0, 0])) == expected, sample


def test_collision_keeps_greatest_rel_path(routed):
    _, _, r = routed
    rows = r.filter("sample = 'S9-c' AND category = 'Bam' AND name = 'S9-c.bam'").collect()
    assert [x.rel_path for x in rows] == ["b/S9-c.bam"]


def test_profiles(routed):
    _, profiles, _ = routed
    p = {r.sample: r for r in profiles.collect()}
    assert p["S1-a"].sample_type == "A" and not p["S1-a"].gated
    assert p["S5-g"].gated
    assert p["S10-x"].sample_type == "B" and not p["S10-x"].gated
    assert set(p) == set(SHAPES)


def test_classification_with_copy_error(spark, routed):
    entries, _, r = routed
    errors = spark.createDataFrame([("B1", "S0-b", "disk full")], "batch STRING, sample STRING, error STRING")
    classified = outcomes.classify_samples(entries, r, errors)
    c = {x.sample: x.classification for x in classified.collect()}
    assert c["S0-b"] == "EMPTY" and c["S4-i"] == "NORMAL" and c["S6-e"] == "EMPTY"
    attempts = spark.createDataFrame([("t1", "B1", T, T + dt.timedelta(seconds=3), None)],
                                     "task_id STRING, batch STRING, started_at TIMESTAMP_NTZ, "
                                     "ended_at TIMESTAMP_NTZ, error_message STRING")
    out = outcomes.batch_outcomes(classified, attempts).collect()[0]
    assert out.status == "PARTIAL_SUCCESS" and out.sample_failed == 1 and out.duration_ms == 3000
    assert out.sample_total == len(SHAPES) == out.sample_normal + out.sample_empty
    assert out.sample_errors == ["results/S0-b: disk full"]


def test_routing_is_idempotent(routed):
    entries, profiles, r = routed
    again = routing.route_files(entries, profiles)
    assert sorted(map(tuple, r.collect())) == sorted(map(tuple, again.collect()))


def test_operators_on_stored_entries_shuffle_nothing(spark, capsys):
    inv = spark.createDataFrame(inventory_rows(), "root STRING, path STRING, name STRING, is_dir BOOLEAN, size BIGINT, mtime TIMESTAMP")
    entries = routing.by_sample(routing.locate_samples(inv))
    routing.route_files(entries).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
