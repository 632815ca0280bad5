SELECT panel, rest AS stripped_text FROM _lowered_panels JOIN _without_trailing ON text = lowered
