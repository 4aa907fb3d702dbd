import pytest

from ridgeline.__main__ import resolve
from ridgeline.plans.text import run_word_count


def test_resolve_names_run_functions():
    assert resolve("plans.text.run_word_count") is run_word_count
    with pytest.raises(SystemExit):
        resolve("plans.text.word_count")
