import pickle
import subprocess
import sys
from types import SimpleNamespace

from dockstats.llm.sharing import share
from dockstats.llm.words import word_splitter

WORKER_SCRIPT = """
import pickle, sys
import pyarrow
sys.modules["dockstats"] = None
split = pickle.load(sys.stdin.buffer)
print(*split(pyarrow.array(["Two words"])).vocabulary)
"""


def test_broadcast_model_runs_on_worker_without_dockstats_installed():
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    pickled_model = share(session, word_splitter())
    assert (
        subprocess.check_output(
            [sys.executable, "-c", WORKER_SCRIPT], input=pickled_model
        )
        == b"two words\n"
    )
