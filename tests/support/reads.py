"""Count the input rows read by Spark jobs."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total input rows of all stages that ``action`` runs, in any thread or stream."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_input_rows_by_stage() -> dict[int, int]:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        java_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage.inputRecords() for stage in java_stages}

    prior_stages = get_input_rows_by_stage()
    action()
    return sum(
        rows
        for stage_id, rows in get_input_rows_by_stage().items()
        if stage_id not in prior_stages
    )
