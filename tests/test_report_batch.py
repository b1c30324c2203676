"""The report batch gives the same rows as each report run on its own."""

from spendsight.plans import batch, star, wide
from spendsight.sources.database import Database
from spendsight.sources.tables import Inputs
from tests.compare import assert_same


def test_batch_reports_equal_standalone_reports(spark, odd, tmp_path):
    raw = Inputs.read(spark, odd)
    src = wide.WideSource(star.fact_records(raw.ad_performance),
                          star.current_campaigns(raw.campaign_meta), raw.channel_rates)
    database = Database(spark, str(tmp_path / "reports"))
    counts = {r["table_name"]: r["row_count"]
              for r in batch.write_report_batch(src, database).collect()}
    assert set(counts) == set(batch.REPORTS)
    for name, report in batch.REPORTS.items():
        direct = report(src)
        rows = database.read(name).collect()
        assert counts[name] == len(rows)
        assert database.read(name).columns == direct.columns, name
        assert_same([tuple(r) for r in rows], [tuple(r) for r in direct.collect()], False,
                    direct.columns)
