"""A known monthly panel and the figures it must produce.

The panel has three categories over 48 months (2015-01 to 2018-12). Its
feature table has 126 rows over 42 months, the holdout is 2018-07 to 2018-12
(108 train and 18 test rows), and the no-model forecasts have the holdout RMSE
values listed below. HOLDOUT_PREDICTIONS are a boosted-tree model's predictions
for the holdout months, used to check the RMSE operators.
"""

from datetime import date

# category, year, then sales for January to December.
PANEL_CSV = """\
Furniture,2015,4310.122,1200.448,11629.718,5879.2535,12731.452,6030.378,6812.227,9030.7538,10805.701,7253.528,11360.068,13541.856
Furniture,2016,4995.776,2477.58,3545.556,9049.932,12569.469,17205.6925,5969.808,9881.194,13563.5766,4174.879,14115.034,9812.894
Furniture,2017,5950.823,17905.412,6625.768,8803.853,14383.246,7299.393,3889.469,13048.604,13095.4902,12988.749,11345.994,31126.473
Furniture,2018,6179.269,8271.856,13894.612,14953.996,7397.294,6082.188,10098.458,9443.976,8230.544,6798.808,19476.554,17375.968
Office Supplies,2015,17894.2665,9257.428,31150.4505,22816.7944,16372.259,20410.109,14098.097,20263.865,34623.0025,19523.248,34729.899,26990.0645
Office Supplies,2016,8427.39,10964.009,17250.82,22755.7718,36736.133,21059.767,17637.8438,18836.5698,39375.44,12412.531,29842.85,32257.488
Office Supplies,2017,19994.874,22715.3888,25651.5688,18761.3915,23754.9508,21759.5186,36000.9622,18419.985,28930.826,35777.8902,42589.604,27841.815
Office Supplies,2018,36481.13,52960.789,32557.284,28135.6695,46434.497,39694.586,43724.7554,38225.116,57818.8079,48634.168,49625.445,54785.901
Technology,2015,3240.8312,12970.582,4512.15,3477.676,4374.887,5541.001,6695.13,7804.415,6475.878,5395.678,3813.152,13797.805
Technology,2016,4083.744,3276.691,8437.544,3430.586,5337.13,27099.292,4880.246,5313.242,6624.46,10907.264,11031.7676,12649.524
Technology,2017,14121.7978,3578.612,6549.226,4296.504,7881.82,10325.952,3264.272,10535.504,5819.906,6445.812,14031.608,13325.128
Technology,2018,5862.841,7269.093,11705.659,4807.613,13094.81,4607.982,14247.467,6116.389,13119.437,13570.277,10693.022,5518.661
"""

# category, then predictions for 2018-07 to 2018-12.
HOLDOUT_PREDICTIONS_CSV = """\
Furniture,13580.118,10066.511,11446.504,11714.843,12101.839,14919.804
Office Supplies,33887.246,40087.754,35154.086,39896.28,28021.53,36703.246
Technology,7802.8804,4479.612,8454.142,10225.556,8835.235,25635.191
"""

# Holdout RMSE of the no-model forecasts.
NAIVE_RMSE = {"lag_1": 7344.397, "roll_3": 6165.078, "roll_6": 6850.646}
# Holdout RMSE of HOLDOUT_PREDICTIONS, overall and per category.
PREDICTION_RMSE = {None: 10741.214, "Furniture": 4231.597, "Office Supplies": 15726.824, "Technology": 8993.424}

# First feature row: Furniture, 2015-07.
FIRST_FEATURE_ROW = dict(sales=6812.227, lag_1=6030.378, lag_2=12731.452, lag_3=5879.2535, roll_3=8213.6945, roll_6=6963.5619167)


def panel_rows():
    rows = []
    for line in PANEL_CSV.strip().splitlines():
        cat, year, *vals = line.split(",")
        for m, v in enumerate(vals, start=1):
            rows.append((cat, date(int(year), m, 1), float(v)))
    return rows


def prediction_rows():
    """(category, period, y_true, y_pred) for the 18 holdout rows."""
    actual = {(c, p): s for c, p, s in panel_rows()}
    rows = []
    for line in HOLDOUT_PREDICTIONS_CSV.strip().splitlines():
        cat, *vals = line.split(",")
        for i, v in enumerate(vals):
            p = date(2018, 7 + i, 1)
            rows.append((cat, p, actual[(cat, p)], float(v)))
    return rows
