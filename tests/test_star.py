"""The whole build, CSV exports and the two raw CSV layouts."""

from __future__ import annotations

import glob
import os

import pandas as pd
from panelmart.jobs.model import STAGE_TRADE_SQL
from panelmart.operators.staging import stack_layouts, stage
from panelmart.sources.tables import read_table


def test_layout_order_never_swaps_values(spark, odd):
    raw = read_table(spark, odd, "raw_panel")
    gen = read_table(spark, odd, "generated_panel")
    a = stage(stack_layouts(raw, gen)).toPandas()
    b = stage(stack_layouts(gen.select(*reversed(gen.columns)),
                            raw.select(*reversed(raw.columns)))).toPandas()
    cols = list(a.columns)
    pd.testing.assert_frame_equal(a.sort_values("trade_id").reset_index(drop=True)[cols],
                                  b.sort_values("trade_id").reset_index(drop=True)[cols])
