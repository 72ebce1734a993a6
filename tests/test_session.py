from types import SimpleNamespace

import pytest

from churnlens.session import ensure_checkpoint_dir


def session(master, setting=None):
    """A stand-in for a session that has this master and checkpoint setting."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: setting or default))


def test_local_sessions_get_one_folder():
    own = session("local[4]")
    assert ensure_checkpoint_dir(own) == ensure_checkpoint_dir(own)


def test_clusters_need_a_shared_folder():
    assert ensure_checkpoint_dir(session("yarn", "hdfs://shared/checkpoints")) == "hdfs://shared/checkpoints"
    with pytest.raises(ValueError, match="share"):
        ensure_checkpoint_dir(session("local-cluster[2,1,1024]"))
