import pickle
import subprocess
import sys

from pyspark import cloudpickle

from fleetwake.kernels import grids, nearest, polylines, smoothing


def test_kernels_unpickle_without_fleetwake_installed(tmp_path):
    kernels = [
        grids.merge_labels,
        grids.relax_tile,
        nearest.shortlist_batches,
        polylines.simplify_batches,
        polylines.hull_corners,
        smoothing.smooth_batches,
    ]
    block_import_code = "import pickle, sys; sys.modules['fleetwake'] = None"
    subprocess.run(
        [sys.executable, "-c", f"{block_import_code}; pickle.load(sys.stdin.buffer)"],
        input=cloudpickle.dumps(kernels, pickle.HIGHEST_PROTOCOL),
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
