"""Test suite for keyloom."""

import pytest

pytest.register_assert_rewrite("tests.support")
