"""Hand-sized cohorts with answers worked out by hand.

Four small inputs: a VCF with multi-allelic, haploid, phased and missing
calls; a set of genes and shard intervals for the region job; a screen over
every carrier rule; and the annotation filters in both readings.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from allelesieve.plans import cohort, regions, screening
from allelesieve.plans.pathogenic import pathogenic_alleles
from allelesieve.functions.clinical import COMPAT, STRICT
from allelesieve.operators.filters import reportable_catalog
from allelesieve.operators.annotate import annotation_sites
from allelesieve.operators.rules import gene_list
from allelesieve.sources.tables import CohortTables
from tests.cohort_fixture import annotation, list_rows, record, rules_rows, shard_row, write_tables

SIX = ["S1", "S2", "S3", "S4", "S5", "S6"]


@pytest.fixture(scope="module")
def vcf_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("f1"))
    records = [
        record("0001", 1, "chr1", 100, "A", "C,T", "AC=3,3;AN=9;DB", "GT:AD:GQ",
               ["0/1:9,8,0:40", "1/2:0,7,6:35", "2|2:0,0,9:30", "0/0:9,0,0:50", "./.", "./1:.,4,.:."]),
        record("0001", 2, "chrX", 200, "G", "A", "AC=4;AF=0.5;AN=8", "GT", ["1", "0", "0|1", "1/1", ".", "0/0"]),
        record("0001", 3, "chr2", 300, "T", ".", ".", "GT", ["0/0"] * 6),
        record("0001", 4, "chr2", 400, "T", "G", "AC=.;AN=0", "GT", ["./.", "./.", ".|.", "./.", "./.", "./."]),
    ]
    return write_tables(spark, folder, cohort_records=records, cohort_shards=[shard_row("0001", SIX)])


def by_site(df, *cols):
    return {(r["chrom"], r["pos"], r["alt"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_prevalence_counts(spark, vcf_tables):
    got = by_site(cohort.allele_prevalence(spark, vcf_tables), "carrier_count", "total_samples", "called_samples", "allele_count")
    assert got == {
        ("chr1", 100, "C"): (3, 6, 5, 3),
        ("chr1", 100, "T"): (2, 6, 5, 3),
        ("chrX", 200, "A"): (3, 6, 5, 4),
        ("chr2", 400, "G"): (0, 6, 0, 0),
    }


def test_split_recodes_genotypes_and_depths(spark, vcf_tables):
    rows = {r["alt"]: r for r in cohort.split_multiallelic(spark, vcf_tables).where("pos = 100").collect()}
    assert rows["C"]["gts"] == ["0/1", "1/0", "0|0", "0/0", "./.", "./1"]
    assert rows["T"]["gts"] == ["0/0", "0/1", "1|1", "0/0", "./.", "./0"]
    assert rows["C"]["ad"][1] == [0, 7] and rows["T"]["ad"][1] == [0, 6]
    assert rows["C"]["ad"][4] == [] and rows["C"]["ad"][5] == [0, 4] and rows["T"]["ad"][5] == [0, 0]


def test_split_keeps_prevalence(spark, vcf_tables):
    """Counting on the split genotypes gives the unsplit counts."""
    split = cohort.split_multiallelic(spark, vcf_tables)
    gts = F.transform("gts", lambda g: F.split(g, "[/|]"))
    counted = split.select(
        "chrom", "pos", "alt",
        F.size(F.filter(gts, lambda a: F.array_contains(a, "1"))).alias("carriers"),
        F.aggregate(gts, F.lit(0), lambda acc, a: acc + F.size(F.filter(a, lambda x: x == "1"))).alias("copies"),
    )
    expected = by_site(cohort.allele_prevalence(spark, vcf_tables), "carrier_count", "allele_count")
    assert by_site(counted, "carriers", "copies") == expected


def test_variant_table_defaults(spark, vcf_tables):
    got = by_site(cohort.variant_table(spark, vcf_tables), "AC", "AN", "AF")
    assert got == {
        ("chr1", 100, "C"): (3, 9, 0.0),
        ("chr1", 100, "T"): (3, 9, 0.0),
        ("chrX", 200, "A"): (4, 8, 0.5),
        ("chr2", 400, "G"): (0, 0, 0.0),
    }


def test_dense_sample_table(spark, vcf_tables):
    rows = cohort.sample_table_dense(spark, vcf_tables).collect()
    assert len(rows) == 24
    cell = {(r["line_no"], r["sample"]): r for r in rows}
    assert cell[(1, "S6")]["ad"] == [0, 4, 0] and cell[(1, "S6")]["gq"] == 0 and cell[(1, "S6")]["gt"] == "./1"
    assert cell[(1, "S5")]["ad"] == [0] and cell[(1, "S5")]["gt"] == "./."
    assert cell[(1, "S3")]["gt"] == "2|2"
    assert all(cell[(2, s)]["ad"] == [] for s in SIX)
    assert cell[(2, "S1")]["gt"] == "1" and cell[(2, "S5")]["gt"] == "./."
    assert cell[(4, "S3")]["gt"] == "./."
    sparse = {(r["line_no"], r["sample"]) for r in cohort.sample_table_sparse(spark, vcf_tables).collect()}
    assert sparse == {(1, "S1"), (1, "S2"), (1, "S3"), (1, "S6"), (2, "S1"), (2, "S3"), (2, "S4")}


GENES = [("GA", "chr1", 51, 200), ("GB", "chr1", 401, 500), ("GC", "chr1", 702, 800), ("GE", "chr2", 1001, 5000),
         ("GD", "chr2", 1501, 1600), ("GF", "chr2", 3001, 3100), ("GG", "chr10", 1001, 1100)]
SHARD_SPANS = [("0001", "chr1", 600, 600), ("0002", "chr1", 601, 601), ("0003", "chr1", 590, 700),
               ("0003", "chr2", 1, 900), ("0004", "chr2", 1, 900), ("0005", "chr2", 1, 901), ("0006", "chr3", 1, 9999)]


@pytest.fixture(scope="module")
def region_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("f2"))
    features = [
        (chrom, "test", "gene", start, end, ".", "+", ".", f'gene_id "ID{name}"; gene_type "x"; gene_name "{name}"; level 2;')
        for name, chrom, start, end in GENES
    ] + [("chr1", "test", "exon", 51, 90, ".", "+", ".", 'gene_id "IDGA"; gene_name "GA";')]
    intervals = [(sid, chrom, s, e, "+", f"interval_{sid}") for sid, chrom, s, e in SHARD_SPANS]
    shards = [shard_row(f"000{i}", ["S1"]) for i in range(1, 7)]
    return write_tables(
        spark, folder, gene_features=features, shard_intervals=intervals, cohort_shards=shards,
        gene_lists=list_rows("panel", [g[0] for g in GENES]),
    )


def test_merge_and_select_shards(spark, region_tables):
    t = CohortTables(spark, region_tables)
    merged = sorted(tuple(r) for r in regions.merged_targets(t, bp=100).collect())
    assert merged == [
        ("chr1", 0, 600, "GA,GB"),
        ("chr1", 601, 900, "GC"),
        ("chr10", 900, 1200, "GG"),
        ("chr2", 900, 5100, "GD,GE,GF"),
    ]
    kept = {tuple(r) for r in regions.overlapping_intervals(t, bp=100).collect()}
    assert ("0003", "chr1", 589, 700) in kept
    entries = regions.manifest(t, bp=100).collect()
    assert sorted({r["shard_id"] for r in entries}) == ["0001", "0003", "0005"]
    assert len(entries) == 6


def test_empty_panel_selection_fails(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), gene_lists=list_rows("panel", ["NOPE"]))
    with pytest.raises(ValueError):
        regions.panel_gene_select(spark, folder)


NINE = [f"S{i}" for i in range(1, 10)]
# chrom, pos, GENEINFO, MC, {sample: GT}
SCREEN_SITES = [
    ("chr17", 100, "BRCA1:672", "SO:0001583|missense_variant", {"S1": "0/1"}),
    ("chr13", 200, "ATP7B:540", "SO:0001583|missense_variant", {"S2": "1/1", "S3": "0/1", "S8": "0/1"}),
    ("chr13", 300, "ATP7B:540", "SO:0001589|frameshift_variant", {"S3": "0/1"}),
    ("chrX", 400, "ABCD1:215", "SO:0001583|missense_variant", {"S4": "1", "S5": "0/1", "S6": "0/1"}),
    ("chrX", 500, "ABCD1:215", "SO:0001583|missense_variant", {"S5": "0/1"}),
    ("chr2", 600, "TTN:7273|TTN-AS1:100506866", "SO:0001589|frameshift_variant", {"S1": "0/1"}),
    ("chr2", 700, "TTN:7273", "SO:0001587|nonsense", {"S7": "0/1"}),
    ("chr2", 800, "TTN:7273", "SO:0001583|missense_variant", {"S8": "0/1"}),
    ("chr6", 26092913, "HFE:3077", "SO:0001583|missense_variant", {"S2": "1/1", "S9": "0/1"}),
    ("chr6", 900, "HFE:3077", "SO:0001583|missense_variant", {"S8": "1/1"}),
    ("chr22", 1000, "KREMEN1:83999", "SO:0001583|missense_variant", {"S9": "0/1"}),
]
SCREEN_RULES = [("BRCA1", "any"), ("ATP7B", "biallelic"), ("ABCD1", "xl_recessive"), ("TTN", "truncating"),
                ("HFE", "single_site"), ("MEN1", "any")]


@pytest.fixture(scope="module")
def screen_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("f3"))
    records, annotations = [], []
    for i, (chrom, pos, geneinfo, mc, calls) in enumerate(SCREEN_SITES):
        cells = [calls.get(s, "0/0") for s in NINE]
        records.append(record("0001", i + 1, chrom, pos, "A", "G", "AC=1", "GT", cells))
        annotations.append(annotation(100 + i, chrom.removeprefix("chr"), pos, "A", "G", "Pathogenic", geneinfo, mc))
    genes = [g for g, _ in SCREEN_RULES]
    return write_tables(
        spark, folder, cohort_records=records, cohort_shards=[shard_row("0001", NINE)], annotation_records=annotations,
        gene_rules=rules_rows(SCREEN_RULES),
        gene_lists=list_rows("panel", genes) + list_rows("recessive", ["ATP7B", "HFE"]),
    )


def genes_by_sample(df):
    out = {}
    for r in df.collect():
        out[r["sample"]] = sorted(t.split(":")[0].removesuffix("_het") for t in r["tags"])
    return out


def test_screen_compat(spark, screen_tables):
    got = genes_by_sample(screening.cohort_screen_findings(spark, screen_tables))
    assert got == {
        "S1": ["BRCA1", "TTN"],
        "S2": ["ATP7B", "HFE"],
        "S4": ["ABCD1"],
        "S5": ["ABCD1", "ABCD1"],
        "S9": ["HFE", "KREMEN1"],
    }
    s5 = screening.cohort_screen_findings(spark, screen_tables).where("sample = 'S5'").first()["tags"]
    assert s5 == ["ABCD1:215_het", "ABCD1:215_het"]
    assert screening.carrier_count(spark, screen_tables).first()["carrier_count"] == 5


def test_screen_strict(spark, screen_tables):
    got = genes_by_sample(screening.cohort_screen_findings_strict(spark, screen_tables))
    assert got == {
        "S1": ["BRCA1", "TTN"],
        "S2": ["ATP7B", "HFE"],
        "S3": ["ATP7B", "ATP7B"],
        "S4": ["ABCD1"],
        "S5": ["ABCD1", "ABCD1"],
        "S7": ["TTN"],
    }
    assert screening.carrier_count_strict(spark, screen_tables).first()["carrier_count"] == 6


def test_carrier_report_lines(spark, screen_tables):
    lines = [r["line"] for r in screening.carrier_report(spark, screen_tables).orderBy("line_no").collect()]
    assert lines[0] == "carrier_count\t5"
    assert lines[1].startswith("S1\tBRCA1:672\t")
    assert [ln.split("\t")[0] for ln in lines[1:]] == ["S1", "S2", "S4", "S5", "S9"]


# CLNSIG, GENEINFO, MC, keep compat, keep strict, catalog compat, catalog strict
FILTER_CASES = [
    ("Pathogenic", "BRCA1:672", "SO:0001583|missense_variant", 1, 1, 1, 1),
    ("Likely_pathogenic", "BRCA1:672", "SO:0001583|missense_variant", 1, 1, 1, 1),
    ("Pathogenic/Likely_pathogenic", "BRCA1:672", "SO:0001583|missense_variant", 0, 1, 1, 1),
    ("Conflicting_classifications_of_pathogenicity", "BRCA1:672", "SO:0001583|missense_variant", 0, 0, 0, 0),
    ("Benign", "BRCA1:672", "SO:0001583|missense_variant", 0, 0, 0, 0),
    (None, "BRCA1:672", "SO:0001583|missense_variant", 0, 0, 0, 0),
    ("Pathogenic", "KREMEN1:83999", "SO:0001583|missense_variant", 1, 0, 0, 0),
    ("Pathogenic", "ATP7B:540", "SO:0001583|missense_variant", 1, 1, 0, 0),
    ("Pathogenic", "ATP7B:540", "SO:0001589|frameshift_variant", 1, 1, 1, 1),
    ("Pathogenic", "ATP7B:540", "SO:0001587|nonsense", 1, 1, 0, 1),
    ("Pathogenic", "HFE:3077", "SO:0001583|missense_variant", 1, 1, 0, 1),
    ("Pathogenic", "HFE:3077", "SO:0001589|frameshift_variant", 1, 1, 0, 0),
]


@pytest.fixture(scope="module")
def filter_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("f4"))
    records, annotations = [], []
    for i, (clnsig, geneinfo, mc, *_) in enumerate(FILTER_CASES):
        # Case 10 sits at the C282Y site; the other HFE case elsewhere.
        chrom, pos = ("chr6", 26092913) if i == 10 else ("chr1", 1000 + i)
        records.append(record("0001", i + 1, chrom, pos, "C", "T", "AC=1", "GT", ["0/1"]))
        annotations.append(annotation(i + 1, chrom.removeprefix("chr"), pos, "C", "T", clnsig, geneinfo, mc))
    return write_tables(
        spark, folder, cohort_records=records, cohort_shards=[shard_row("0001", ["S1"])], annotation_records=annotations,
        gene_lists=list_rows("panel", ["BRCA1", "ATP7B", "HFE", "MEN1"]) + list_rows("recessive", ["ATP7B", "HFE"]),
    )


@pytest.mark.parametrize("mode,column", [(COMPAT, 3), (STRICT, 4)])
def test_pathogenic_panel_filter(spark, filter_tables, mode, column):
    t = CohortTables(spark, filter_tables)
    kept = {r["line_no"] for r in pathogenic_alleles(t, mode).collect()}
    assert kept == {i + 1 for i, case in enumerate(FILTER_CASES) if case[column]}


@pytest.mark.parametrize("mode,column", [(COMPAT, 5), (STRICT, 6)])
def test_reportable_catalog(spark, filter_tables, mode, column):
    t = CohortTables(spark, filter_tables)
    sites = annotation_sites(t.annotations, t.contig_aliases)
    got = {r["variation_id"] for r in reportable_catalog(sites, gene_list(t.gene_lists, "panel"), gene_list(t.gene_lists, "recessive"), mode).collect()}
    assert got == {i + 1 for i, case in enumerate(FILTER_CASES) if case[column]}
