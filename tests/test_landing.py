"""Landing reads, raw line validation and the landing inventory on small made-up files."""

import os

import pytest

GOOD = ('{"Temperature":21.5,"Humidity":60.25,"Rainfall":12.0,"pH":6.5,"EC":1.1,"Solar_Radiation":480.0,'
        '"Wind_Speed":3.2,"NDVI":0.41,"EVI":0.3,"sensor_id":"AGRI-IOT-3","event_time":"2026-05-07 14:10:08"}')


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_a_landing_path_without_scheme_is_on_the_default_file_system(spark, tmp):
    from sensorlake.sources.files import qualified

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    old = conf.get("fs.defaultFS")
    assert qualified(spark, tmp) == f"file:{tmp}"
    try:
        conf.set("fs.defaultFS", "viewfs://landing/")
        conf.set("fs.viewfs.mounttable.landing.link./data", f"file:{tmp}")
        assert qualified(spark, "/data/in") == "viewfs://landing/data/in"
    finally:
        conf.set("fs.defaultFS", old)
