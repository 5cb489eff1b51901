"""Reference SQL (DuckDB dialect) for the comparison of significance tests, one screen for each test."""

from __future__ import annotations

from allelesieve.plans.annotation_sql import PLP, significant
from allelesieve.plans.screening_sql import screen_cte

_DEFAULT = significant("CLNSIG", False)
TESTS = {
    "default": _DEFAULT,
    "combined": f"list_has_any(regexp_split_to_array(CLNSIG, '[,/|]'), {PLP})",
    "reviewed": f"({_DEFAULT} AND CLNREVSTAT <> 'no_assertion_criteria_provided')",
    "conflicting": f"(COALESCE({_DEFAULT}, false) OR contains(CLNSIGCONF, 'Pathogenic(') OR contains(CLNSIGCONF, 'Likely_pathogenic('))",
}


def _people(test: str) -> str:
    return f"(WITH {screen_cte(False, TESTS[test]).strip()} SELECT DISTINCT sample FROM findings)"


def _one(test: str) -> str:
    return f"""
SELECT '{test}' AS test,
  (WITH {screen_cte(False, TESTS[test]).strip()} SELECT count(*) FROM kept) AS alleles,
  (WITH {screen_cte(False, TESTS[test]).strip()} SELECT count(*) FROM findings) AS findings,
  (SELECT count(*) FROM {_people(test)}) AS people,
  (SELECT count(*) FROM {_people(test)} WHERE sample NOT IN {_people('default')}) AS people_added,
  (SELECT count(*) FROM {_people('default')} WHERE sample NOT IN {_people(test)}) AS people_dropped"""


SIGNIFICANCE_TEST_IMPACT_SQL = " UNION ALL ".join(map(_one, TESTS))
