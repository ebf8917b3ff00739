"""Plan shape: one regular expression per message, no Python evaluation, partial limits."""

from tillfeed.plans import common, decoding


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_runs_the_envelope_regex_once(spark, data_dir):
    plan = _plan(decoding.decode_strict(spark, f"{data_dir}/sf0.001"))
    assert plan.count("regexp_extract(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_messages_are_not_shuffled_to_remove_copies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (decoding.decode_lenient, decoding.decode_messages_job, decoding.reject_summary, decoding.cast_or_zero):
        final = _plan(job(spark, folder))
        shuffles = [line for line in final.split("\n") if "Exchange hashpartitioning" in line]
        assert shuffles and not any("value#" in line or "body#" in line for line in shuffles)


def test_current_table_limits_before_the_shuffle(spark, data_dir):
    df = common.current_table(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    physical = _plan(df)
    assert "BatchEvalPython" not in physical


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(common.messages(spark, f"{data_dir}/sf0.001").select("topic", "partition", "offset"))
    assert "value" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    from tillfeed.plans import feed

    folder = f"{data_dir}/sf0.001"
    plan = _plan(feed.non_ascii_bodies(spark, folder))
    assert "PushedFilters: [IsNotNull(value)]" in plan
    counted = _plan(feed.replayed_messages(spark, folder))
    schema = counted.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<topic:string,partition:int,offset:bigint>"
