"""Reading readings from a database table in parallel ranges gives the same
rows as the files.  Uses an in-memory embedded database inside this process.
Databases store no NaN, so rows go in with NaN as NULL, as every database
write of the jobs does."""

import uuid

from plantpulse import schemas
from plantpulse.operators.ingest import normalize_nulls
from plantpulse.sources.files import read_table
from plantpulse.sources.jdbc import read_jdbc, write_jdbc


def test_database_scan_equals_files(spark, sf_small):
    from plantpulse.session import configure
    configure(spark)
    url = f"jdbc:derby:memory:pp{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    files = normalize_nulls(read_table(spark, sf_small, "readings"))
    write_jdbc(files, url, "READINGS", mode="overwrite", properties=props)
    db = read_jdbc(spark, url, "READINGS", schemas.READINGS, partition_column="TS",
                   lower_bound="2025-10-15 00:00:00", upper_bound="2025-11-16 00:00:00",
                   num_partitions=4, properties=props)
    assert db.rdd.getNumPartitions() == 4

    def key(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, db.collect()), key=repr) == sorted(map(key, files.collect()), key=repr)
