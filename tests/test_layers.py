"""Test that each package imports only from its own layer or lower layers."""

import re
from pathlib import Path

import pytest

import tallyfit

LAYERS = ["functions", "sources", "operators", "models", "plans", "streaming"]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_does_not_import_higher_layers(layer):
    allowed = set(LAYERS[: LAYERS.index(layer) + 1])
    for module in Path(tallyfit.__file__).with_name(layer).glob("*.py"):
        assert (
            set(re.findall(r"from tallyfit\.(\w+)", module.read_text())) <= allowed
        ), module.name
