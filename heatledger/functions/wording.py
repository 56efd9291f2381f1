"""Static Russian text for the protocol template, in display order."""

# Title page.
FORM_NAME = "Протокол теплового контроля"
FORM_SUBJECT = "контактов и контактных соединений с применением термоиндикаторов"
AT_PLANT = "на "
TITLE = "ПРОТОКОЛ №%s %s от %s"
SUBTITLE = "теплового контроля электрооборудования"
EQUIPMENT_LIST = "Перечень обследованных электроустановок"
POINT_COUNT = "Количество контрольных точек"
STICKER_COUNT = "Количество ТИН"
NO_DATA = "Нет данных"
INSPECTED_BY = "Обследование провели"
UNNAMED_INSPECTORS = "Персонал, который провел осмотр"
INSPECTION_DAYS = "Даты осмотра"
PERIOD = "%s — %s"
CAMERA_FIELDS = {
    "thermal_device_type": "Тепловизор",
    "thermal_device_serial": "Серийный номер",
    "thermal_device_certificate": "Свидетельство о поверке",
    "thermal_device_certificate_valid_until": "Действительно до",
}

# Summary.
SUMMARY_HEADING = "Сводная информация по обследованию"

# Defect table: column headers and group headings.
DEFECT_COLUMNS = (
    "№",
    "Диспетчерское наименование электрооборудования; узел",
    "Фотография термоиндикатора и термограмма",
    "Выявленный дефект",
)
GROUP_HEADING = "%s дефекты %s"
GROUP_GRADES = {
    "CRITICAL": "Критические",
    "EMERGENCY": "Аварийные",
    "DEVELOPING": "Развивающиеся",
}
GROUP_KINDS = {"MOTOR": "двигателей", "PANEL": "распределительных устройств"}
NO_ROWS = "Нет данных для отображения за указанный период."
STANDARD = (
    "* согласно РД 34.45-51.300-97 и типовой инструкции по применению термоиндикаторов"
)

# Defect table: row content. The unit symbols use Cyrillic letters.
DEGREES = " °С"
AMPERES = " А"
NO_PHOTOS = "Изображения отсутствуют"
STICKER_HEADING = "Результаты термоиндикаторного контроля"
STICKER_TYPE = "Термоиндикатор"
STICKER_READING = "Температура, зафиксированная ТИН"
NO_STICKER = "ТИН отсутствует"
LIMIT = "норма ≤ "
CAMERA_HEADING = "Результаты тепловизионного контроля"
OBSERVED = "Зафиксированная тепловизором температура"
ENVIRONMENT = "Температура окружающей среды"
SIMILAR_UNIT = "Температура идентичного узла"
NOMINAL_CURRENT = "Номинальный ток"
MEASURED_CURRENT = "Рабочий ток нагрузки"
LOAD_FACTOR = "Коэффициент нагрузки"
RISE = "Превышение температуры"
RISE_AT_HALF_LOAD = "Превышение температуры при 50% нагрузки"
RISE_AT_RATED_LOAD = "Превышение температуры при номинальном токе"
OVER_LIMIT = "Превышение предельно допустимой температуры"
CONCLUSION = "Вывод"
CLASSIFICATION = "Классификация дефекта"
WITHIN_LIMITS = "Температура в пределах нормы"
VERDICTS = {
    "CRITICAL": "критический, незамедлительный вывод в ремонт",
    "EMERGENCY": "аварийный, требуется вывод в ремонт",
}

# Debug mode: captions for the displayed values.
NOT_AVAILABLE = "N/A"
DEBUG_HEADING = "DEBUG INFO"
DEBUG_CAPTIONS = {
    "t_sticker": "Показания ТИН",
    "t_environment": "Температура окр. среды",
    "t_similar_unit": "Температура идентичного узла",
    "t_observed": "Температура, измеренная тепловизором",
    "t_max": "Макс. допустимая температура",
    "t_excess": "Макс. допустимое превышение температуры",
    "measured_current": "Измеренный ток",
    "nominal_current": "Номинальный ток",
    "load_factor": "Коэффициент нагрузки",
    "load_factor_range": "Диапазон нагрузки -L- 30% -M- 60% -H- 100% -O",
    "t_observed_excess": "Повышение температуры над окр. средой",
    "t_observed_excess_50": "Расчетное повышение при 50% нагрузки",
    "t_observed_excess_100": "Расчетное повышение при 100% нагрузки",
    "criticality": "Критичность дефекта",
    "criticality_sort": "Сортировка по критичности (1=CRITICAL, 2=EMERGENCY, 3=DEVELOPING)",
    "is_panel": "Тип оборудования (PANEL/MOTOR)",
    "t_over_max_excess": "Превышение над допустимым повышением",
}

# Signatures and footer.
INSPECTOR_POST = "Инженер тепловизионного контроля"
SIGNATURE_COLUMNS = ("(должность)", "(подпись)", "(ФИО)")
COUNTERSIGNERS = ("Протокол составил", "Протокол проверил")
GENERATED_AT = "Отчет сгенерирован"
VERSION = "Версия"
