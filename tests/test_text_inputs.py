"""Text readers: the input tables written out as text files read back unchanged."""

from __future__ import annotations

import gzip
import os

import pyarrow.parquet as pq

from allelesieve.sources import text_inputs as T


def table(sf_small, name):
    return pq.read_table(os.path.join(sf_small, f"{name}.parquet")).to_pylist()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gtf_round_trip(spark, sf_small, tmp_path):
    features = table(sf_small, "gene_features")
    cols = ["seqname", "source", "feature", "start", "end", "score", "strand", "frame", "attributes"]
    text = "#!genome-build test\n" + "".join("\t".join(str(r[c]) for c in cols) + "\n" for r in features)
    path = tmp_path / "genes.gtf.gz"
    path.write_bytes(gzip.compress(text.encode()))
    got = T.read_gtf(spark, str(path))
    assert rows(got) == sorted((tuple(r[c] for c in cols) for r in features), key=repr)


def test_interval_lists_and_bed(spark, sf_small, tmp_path):
    spans = table(sf_small, "shard_intervals")
    want = sorted(((r["shard_id"], r["chrom"], r["start"], r["end"], r["strand"], r["name"]) for r in spans), key=repr)
    for fmt, folder in (("interval_list", tmp_path / "il"), ("bed", tmp_path / "bed")):
        folder.mkdir()
        by_shard = {}
        for r in spans:
            by_shard.setdefault(r["shard_id"], []).append(r)
        for shard, items in by_shard.items():
            if fmt == "interval_list":
                body = "@HD\tVN:1.6\n@SQ\tSN:chr1\tLN:1000\n" + "".join(
                    f"{r['chrom']}\t{r['start']}\t{r['end']}\t{r['strand']}\t{r['name']}\n" for r in items)
            else:
                body = "".join(f"{r['chrom']}\t{r['start'] - 1}\t{r['end']}\t{r['name']}\t0\t{r['strand']}\n" for r in items)
            (folder / f"{shard}.{fmt}").write_text(body)
        assert rows(T.read_intervals(spark, str(folder), fmt)) == want


def test_rule_table_lists_and_aliases(spark, sf_small, tmp_path):
    rules = sorted(table(sf_small, "gene_rules"), key=lambda r: r["row_no"])
    header = "Gene\tGene MIM\tDisease/Phentyope\tDisorder MIM\tPhenotype Category\tInheritance\tSF List Version\tVariants to report\r\n"
    body = "\n".join("\t".join(r[c] for c in T.RULE_COLUMNS) for r in rules)
    (tmp_path / "rules.tsv").write_bytes((header + body).encode("utf-8"))
    got = T.read_rule_table(spark, str(tmp_path / "rules.tsv"))
    assert rows(got) == sorted((tuple(r[c] for c in ("row_no", *T.RULE_COLUMNS)) for r in rules), key=repr)

    lists = table(sf_small, "gene_lists")
    for name in {r["list_name"] for r in lists}:
        entries = sorted((r for r in lists if r["list_name"] == name), key=lambda r: r["line_no"])
        (tmp_path / f"{name}.txt").write_text("\n".join(r["entry"] for r in entries) + "\n")
        got = T.read_gene_list(spark, str(tmp_path / f"{name}.txt"), name)
        assert rows(got) == sorted(((name, r["line_no"], r["entry"]) for r in entries), key=repr)

    aliases = table(sf_small, "contig_aliases")
    (tmp_path / "chr_map.tsv").write_text("".join(f"{r['src']}\t{r['dst']}\n" for r in aliases))
    assert rows(T.read_contig_map(spark, str(tmp_path / "chr_map.tsv"))) == sorted(
        ((r["src"], r["dst"]) for r in aliases), key=repr)
