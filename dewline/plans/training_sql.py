"""DuckDB SQL equivalents of the training plans, where expressible in SQL."""

from dewline.plans.common_sql import SAMPLES

USABLE_SAMPLES = f"""
with {SAMPLES}
select sample_id, ambient_temperature, ambient_humidity, anomaly from samples
"""
