"""The command line lists and runs queries."""

from netlens.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "huawei_traffic_report" in out and "huawei_presence_sync" in out


def test_run_writes_result(spark, data_dir, scratch):
    assert main(["run", "peer_lookup_gaps", "--data", f"{data_dir}/sf0.001", "--out", f"{scratch}/gaps"]) == 0
    assert spark.read.parquet(f"{scratch}/gaps").columns == ["peer_ip", "device_id", "asn", "missing"]
