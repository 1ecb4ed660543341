"""What Hive queries touch, one made-up query for each form."""

import datetime as dt
import re
import tempfile

import pytest
from vigil.plans import jobs

CASES = [
    ("select a, B from t", "SELECT", "/d/t/a /d/t/B"),
    ("-- x\nSELECT a.id, b.name n, count(*) AS total FROM s.t a JOIN u AS b ON a.id = b.k WHERE a.z = 'from q'",
     "SELECT", "/s/t/id /d/u/name"),
    ("SELECT x.a FROM (SELECT a, c FROM s.t WHERE d IS NOT NULL) x WHERE x.a IN (SELECT e FROM u)",
     "SELECT", "/s/t/a /s/t/c /d/u/e"),
    ("SELECT * FROM t LIMIT 3", "SELECT", "/d/t/*"),
    ("SELECT A.*, 2 * b.x y FROM t a, u b", "SELECT", "/d/t/* /d/u/x"),
    ("SELECT count(*) FROM t", "SELECT", "/d/t"),
    ("SELECT a FROM t UNION ALL SELECT b FROM u", "SELECT", "/d/t/a /d/u/b"),
    ("INSERT OVERWRITE TABLE s.x PARTITION (dt='1')\nSELECT a FROM t", "SELECT", "/d/t/a"),
    ("INSERT INTO x SELECT b FROM x", "SELECT", "/d/x/b"),
    ("create table s.x as select a from t", "SELECT", "/s/x /d/t/a"),
    ("CREATE TABLE IF NOT EXISTS x (id int, name string COMMENT 'n')", "CREATE", "/d/x"),
    ("DROP TABLE IF EXISTS `s`.`x y`", "DROP", "/s/x y"),
    ("drop database s", "DROP", ""),
    ("ALTER TABLE x ADD COLUMNS (note STRING COMMENT 'from t')", "ALTER", "/d/x"),
    ("DELETE FROM x WHERE id = 3 AND k IN (SELECT k FROM u)", "DELETE", "/d/x /d/u/k"),
    ("UPDATE x SET a = b, C = concat(d, 'x') WHERE e = 1", "UPDATE", "/d/x/a /d/x/C"),
    ("SELECT CASE WHEN a > 1 THEN b ELSE NULL END k, cast(c AS decimal(3, 2)), sum(t.e) OVER (PARTITION BY f) FROM t",
     "SELECT", "/d/t/a /d/t/b /d/t/c /d/t/e /d/t/f"),
    ("SELECT DISTINCT a, /* b, */ 'c' FROM t -- , d", "SELECT", "/d/t/a"),
    ("SELECT info.city, v.word FROM t LATERAL VIEW explode(words) v AS word", "SELECT", "/d/t/info"),
    ("WITH r AS (SELECT a FROM t) SELECT r.a FROM r", "WITH", "/d/t/a"),
    ("SELECT a, (SELECT max(o.b) FROM u) m FROM t o LEFT OUTER JOIN w ON o.a = w.a", "SELECT", "/d/t/a /d/t/b /d/w/a /d/u"),
    ("FROM t INSERT OVERWRITE TABLE x SELECT a INSERT INTO y SELECT b", "FROM", "/d/t/a /d/t/b"),
    ("", None, ""), (None, None, ""), ("'open", "", ""), ("SELECT", "SELECT", ""), (")) ((", None, ""),
]


def test_jobs_touch_what_their_latest_query_names(spark):
    at = [dt.datetime(2026, 3, 1, h) for h in range(3)]
    conf = {"hive.query.string": "DROP TABLE Pay", "mapreduce.job.user.name": "ann", "hive.current.database": "hr"}
    rows = [("j1", "east", at[0], at[0], conf), ("j1", "east", at[1], at[0], conf), ("j2", "east", at[0], at[0], None),
            ("j3", "west", at[0], at[2], {"hive.query.string": "select a.X, 1 from t a"})]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "job_id string, site string, fetched_at timestamp, started_at timestamp, "
                                "conf map<string,string>").write.parquet(f"{folder}/job_confs.parquet")
    rule = (1, "east", "hive", "/HR/pay", "SALARY", 1)
    spark.createDataFrame([rule], "rule_id long, site string, kind string, pattern string, sensitivity_type string, "
                                  "priority int").write.parquet(f"{folder}/sensitivity_rules.parquet")
    policy = ("p", 1, "east", "hiveQueryLog", "x", "filter", '{"expression": "command = \'DROP\' AND sensitivity_type = \'SALARY\'"}',
              True, False)
    spark.createDataFrame([policy], "policy_id string, version int, site string, application string, alert_executor_id string, "
                                    "policy_type string, policy_def string, enabled boolean, deleted boolean"
                          ).write.parquet(f"{folder}/policies.parquet")
    assert {tuple(r) for r in jobs.hive_query_resources(spark, folder).collect()} == {
        ("j1", "east", "ann", "DROP", "/hr/Pay"), ("j3", "west", None, "SELECT", "/default/t/X")}
    assert [(r.policy_id, r.job_id, r.user, r.resource) for r in jobs.hive_query_alerts(spark, folder).collect()] == [
        ("p", "j1", "ann", "/hr/Pay")]
