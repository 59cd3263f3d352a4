"""Enable pytest assertion rewriting in the shared helpers, so that failures show the compared values."""

import pytest

pytest.register_assert_rewrite("tests.support")
