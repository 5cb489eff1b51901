"""Column-level building blocks: INFO lookups, genotype parsing, clinical tests."""

from allelesieve.functions import clinical, genotypes, vcf_fields

__all__ = ["clinical", "genotypes", "vcf_fields"]
