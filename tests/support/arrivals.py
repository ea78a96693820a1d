"""Feed a data folder's rows to streaming queries one batch at a time."""

import random
from pathlib import Path

from reelbridge.schemas import DATASETS
from reelbridge.sources.channels import Landing
from reelbridge.sources.workspace import DataFolder
from tests.support.data import write_rows

NUM_BATCHES = 3


class ShuffledLandingZones:
    """Landing zones that receive rows in random order, so duplicates and late-arriving rows span batches."""

    def __init__(self, spark, data, landing_dir):
        self.whole = DataFolder(spark, data.folder)
        self._data = data
        self._folder = Path(landing_dir)
        self._arrived = 0

    def advance(self):
        self._arrived += 1

    def landing(self, dataset):
        rows = [vars(row) for row in getattr(self._data, dataset)]
        random.Random(dataset).shuffle(rows)
        for batch_id in range(self._arrived):
            path = self._folder / dataset / f"{batch_id}.parquet"
            if not path.exists():
                write_rows(path, dataset, rows[batch_id::NUM_BATCHES])
        return Landing(self.whole.spark, str(self._folder / dataset), DATASETS[dataset])
