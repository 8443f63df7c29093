"""DuckDB SQL that computes the expected row and column counts of each sales report."""

from shelfledger.plans import sales_reports_sql
from shelfledger.plans.report_suite import REPORTS

_STATEMENTS = {
    report.__name__: getattr(sales_reports_sql, report.__name__.upper())
    for report in REPORTS
}

SALES_REPORT_SUITE = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, (SELECT count(*) FROM ({statement})) AS row_count,
               (SELECT count(*)::INT FROM (DESCRIBE {statement})) AS column_count"""
    for name, statement in _STATEMENTS.items()
)
